"""The warehouse: staging, star and load-error tables in one Spark database.

Tables are Parquet catalog tables.  Every write is one Spark job, so a write
that fails (for instance on a required column that is NULL) leaves its table
as it was, while tables written before it stay written.  Appends are not
idempotent: loading twice without a reset doubles staging.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.constraints import enforce
from encore.operators.surrogate import surrogate_id
from encore.session import fresh_path
from encore.writers import RANGE, add_files, claim_range, with_keys_of_range

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """A named Spark database holding the warehouse tables.

    One writer per warehouse is assumed: the next surrogate key of a table is
    found by one scan the first time and then kept from what each append
    observed while writing.  With ``several_writers`` any number of programs may
    append to the tables at once, if all of them set it: each append then claims
    a range of keys.  With ``traced`` the event staging also holds the file and
    line that each record comes from.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None,
                 staging_scale: int = schemas.STAGING_SCALE, traced: bool = False,
                 several_writers: bool = False):
        if not _NAME.match(database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.database = database
        self.several_writers = several_writers
        self.schemas = dict(schemas.TABLE_SCHEMAS)
        self.schemas["event_staging"] = schemas.event_staging_schema(staging_scale)
        self.schemas["song_staging"] = schemas.song_staging_schema(staging_scale)
        if traced:
            self.schemas["event_staging"] = schemas.traced(self.schemas["event_staging"])
        self._next_key: dict[str, int] = {}
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse",
              staging_scale: int = schemas.STAGING_SCALE, traced: bool = False) -> "Warehouse":
        """A new, empty warehouse in its own folder below the shared folder."""
        name = f"encore_{label}_{uuid.uuid4().hex[:10]}"
        wh = cls(spark, name, fresh_path(spark, label), staging_scale, traced)
        wh.create()
        return wh

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self, tables: list[str] | None = None) -> None:
        """Create missing tables, empty."""
        for t in tables or schemas.ALL_TABLES:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(t)} "
                           f"({_ddl(self.schemas[t])}) USING parquet")

    def drop(self, tables: list[str] | None = None) -> None:
        for t in tables or schemas.ALL_TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(t)}")
            self._next_key.pop(t, None)

    def reset(self) -> None:
        """Drop and re-create every table, so the next load starts from empty tables."""
        self.drop()
        self.create()

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def count(self, table: str) -> int:
        return self.table(table).count()

    def next_id(self, table: str) -> int:
        """One above the largest key the table holds, 0 when it is empty."""
        if table not in self._next_key:
            col = schemas.ID_COLUMNS[table]
            top = self.table(table).agg(F.max(col)).first()[0]
            self._next_key[table] = 0 if top is None else int(top) + 1
        return self._next_key[table]

    def _folder(self, table: str) -> str:
        """Where a table's files lie."""
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
        return about.where("col_name = 'Location'").first()["data_type"]

    def _with_fresh_keys(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        if self.several_writers:
            above = -(-self.next_id(table) // RANGE)
            return with_keys_of_range(rows, key, claim_range(self.spark, f"{self._folder(table)}/_keys", above))
        rest = [c for c in rows.columns if c != key]
        return rows.select(surrogate_id(self.next_id(table)).alias(key), *rest)

    def append(self, table: str, rows: DataFrame) -> int:
        """Append ``rows`` in one write; return how many rows were written.

        Tables with a surrogate key get fresh keys above every key already
        stored.  The table's required-column and type-fit rules are checked in
        the write itself, so a violation fails the write and adds nothing.
        The row count and the largest new key are observed by the write job
        itself, so no extra pass over the data or the table is needed.
        """
        schema = self.schemas[table]
        key = schemas.ID_COLUMNS.get(table)
        if key:
            rows = self._with_fresh_keys(table, rows, key)
        rows = enforce(rows, table)
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        seen = Observation(f"append_{table}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if key:
            metrics.append(F.max(key).alias("top"))
        typed = typed.observe(seen, *metrics)
        if self.several_writers:
            add_files(typed, self._folder(table))
            self.spark.catalog.refreshTable(self.name(table))
        else:
            typed.write.insertInto(self.name(table))
        got = seen.get
        if key and got.get("top") is not None:
            self._next_key[table] = max(self.next_id(table), int(got["top"]) + 1)
        return int(got["rows"])
