"""Where each layer's tables live below one lake root."""

from __future__ import annotations

from dataclasses import dataclass

from tillroll.schemas import BRONZE_PARTITION, GOLD_TABLES, SILVER_PARTITION


@dataclass(frozen=True)
class Lake:
    """Paths of the stored tables below ``root`` and their storage format."""

    root: str
    fmt: str = "parquet"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/online_retail"

    @property
    def bronze_arrivals(self) -> str:
        """Bronze rows that the arrival stream stored."""
        return f"{self.root}/bronze/arrivals"

    @property
    def bronze_copy(self) -> str:
        """Bronze rows that the column-mapping copy stored, under its own names."""
        return f"{self.root}/bronze/copied"

    @property
    def quarantine(self) -> str:
        """Landed lines that could not be parsed, with their text."""
        return f"{self.root}/quarantine/lines"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/online_retail"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def star(self, name: str) -> str:
        """A fact or dimension table of the star schema."""
        return f"{self.root}/star/{name}"

    @property
    def history(self) -> str:
        """The audit table of writes, outside every data folder."""
        return f"{self.root}/_audit/history"

    def tables(self) -> dict[str, str]:
        """Table name -> path of the tables that a full refresh writes, in layer order."""
        out = {"bronze": self.bronze, "silver": self.silver}
        out.update({name: self.gold(name) for name in GOLD_TABLES})
        return out

    def partitioning(self, table: str) -> list[str]:
        return {"bronze": BRONZE_PARTITION, "silver": SILVER_PARTITION}.get(table, [])

    def layer(self, table: str) -> str:
        return "bronze" if table.startswith("bronze") else "silver" if table == "silver" else "gold"
