"""Load every sheet of every form: append an agency's upload only when it says something new.

An upload is all rows of one agency and year with the same stamp. Each is compared with the one
before it as a set of rows. One history per sheet keeps the new and changed uploads with their
stamps and all their columns, so the job can be repeated: uploads no later than the last stored
one are passed over.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import normalized_names
from ..operators.joins import roster_semi_join
from ..operators.revisions import latest_rows
from ..session import ensure_checkpoint_dir, run_dir
from ..sources.tables import read_table

STAMP = "uploaded_at"
# Per sheet: its form, and the columns that name the agency and the year.
SHEETS = {
    "service": ("RR-20", "org", "fiscal_year"),
    "expenses": ("RR-20", "org", "fiscal_year"),
    "finance": ("RR-20", "org", "fiscal_year"),
    "vehicles": ("Inventory", "org", None),
    "fleet": ("A-30", "organization", None),
    "facilities": ("A-10", "agency", "report_year"),
}


def stored_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The history at ``path`` with the columns of all its uploads; None before the first one."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _same_upload(left: Sequence[str], right: Sequence[str]) -> Column:
    condition = F.lit(True)
    for a, b in zip(left, right):
        condition = condition & F.col(a).eqNullSafe(F.col(b))
    return condition


def upload_outcomes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per upload not yet ``_stored``: ``outcome`` against the upload before it, and ``n_rows``.

    Row sets are equal when their sizes and two 64-bit checksums over their rows are. A missing
    stamp comes first.
    """
    values = [c for c in rows.columns if c not in (STAMP, "_stored")]
    text = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    coded = rows.select(*keys, STAMP, "_stored", F.xxhash64(text).alias("_a"), F.xxhash64(F.lit(1), text).alias("_b")).distinct()
    uploads = coded.groupBy(*keys, STAMP, "_stored").agg(
        F.count("*").alias("n_rows"), F.struct(F.count("*"), F.bit_xor("_a"), F.bit_xor("_b")).alias("_rows"))
    before = F.lag("_rows").over(Window.partitionBy(*keys).orderBy(F.col(STAMP).asc_nulls_first()))
    outcome = F.when(before.isNull(), "new").when(before == F.col("_rows"), "unchanged").otherwise("changed")
    return uploads.withColumn("outcome", outcome).where(~F.col("_stored")).select(*keys, STAMP, "outcome", "n_rows")


def load_uploads(uploads: DataFrame, roster: DataFrame, path: str, name_col: str, year_col: str | None,
                 upload_time: dt.datetime | None = None) -> DataFrame:
    """Append the new and changed uploads of roster agencies to the history at ``path``; returns all outcomes.

    Column names are normalized and agency names trimmed. ``upload_time`` is the stamp of a sheet
    that has none of its own; without it such a sheet loads once and is then passed over.
    """
    spark = uploads.sparkSession
    ensure_checkpoint_dir(spark)
    rows = uploads.toDF(*normalized_names(uploads.columns))
    if STAMP not in rows.columns:
        rows = rows.withColumn(STAMP, F.lit(upload_time).cast("timestamp_ntz"))
    rows = roster_semi_join(rows.withColumn(name_col, F.trim(name_col)), roster, name_col)
    keys = [c for c in (name_col, year_col) if c]
    history = stored_history(spark, path)
    compared = rows.withColumn("_stored", F.lit(False))
    if history is not None:
        last = history.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(STAMP).alias("_last"), F.lit(True).alias("_known"))
        rows = rows.join(last, _same_upload(keys, [f"_{k}" for k in keys]), "left").where(
            F.col("_known").isNull() | (F.col(STAMP) > F.col("_last")) | (F.col("_last").isNull() & F.col(STAMP).isNotNull())
        ).select(rows.columns)
        known = latest_rows(history, keys).withColumn("_stored", F.lit(True))
        compared = rows.withColumn("_stored", F.lit(False)).unionByName(known, allowMissingColumns=True)
    # The append below changes the table that the outcomes were computed from.
    outcomes = upload_outcomes(compared, keys).checkpoint(eager=True)
    upload = [*keys, STAMP]
    fresh = outcomes.where("outcome <> 'unchanged'").select(*[F.col(c).alias(f"_{c}") for c in upload])
    rows.join(fresh, _same_upload(upload, [f"_{c}" for c in upload]), "left_semi").distinct().write.mode("append").parquet(path)
    return outcomes


def load_all_forms(sheets: dict[str, DataFrame], roster: DataFrame, root: str, upload_time: dt.datetime | None = None) -> DataFrame:
    """Load every sheet into its own history below ``root``; one row per upload with its outcome.

    Facilities come as one sheet for each type of service. ``upload_time`` stamps the sheets that
    carry no stamp (see ``load_uploads``).
    """
    out = None
    for table, frame in sheets.items():
        form, name_col, year_col = SHEETS[table]
        parts = {table: frame}
        if table == "facilities":
            types = [r[0] for r in frame.select("tos").distinct().orderBy("tos").collect()]
            parts = {f"{table}_{t}" if t is not None else table: frame.where(F.col("tos").eqNullSafe(F.lit(t))) for t in types}
        for sheet, rows in parts.items():
            year = F.col(year_col) if year_col else F.lit(None)
            outcomes = load_uploads(rows, roster, f"{root}/{sheet}", name_col, year_col, upload_time).select(
                F.lit(form).alias("form"), F.lit(sheet).alias("sheet"), F.col(name_col).alias("org"),
                year.cast("long").alias("year"), STAMP, "outcome", "n_rows")
            out = outcomes if out is None else out.unionByName(outcomes)
    return out


def ingest_all_forms(spark: SparkSession, data_dir: str, root: str | None = None, upload_time: dt.datetime | None = None) -> DataFrame:
    """Load the uploads of all forms into the histories below ``root``, by default new ones."""
    sheets = {table: read_table(spark, data_dir, table, declared=False) for table in SHEETS}
    return load_all_forms(sheets, read_table(spark, data_dir, "roster"), root or run_dir(spark, "form-histories"), upload_time)
