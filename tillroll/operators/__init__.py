"""DataFrame operators.  Each takes and returns a DataFrame and runs no
action; jobs in ``tillroll.plans`` compose them and decide what to store."""
