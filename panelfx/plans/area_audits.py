"""Checks of the delivered identifiers that the area estimates rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.functions.columns import composite_key
from panelfx.plans.area_panel import CLEAN_SQL, staged_panel
from panelfx.reuse import keep, small_table
from panelfx.session import run_folder
from panelfx.sources.tables import read_table

AUDIT_EFFECT_IDS_SQL = CLEAN_SQL + """
, ids AS (
  SELECT 'cluster' AS id_column, cluster AS id, concat_ws('_', area_id, period) AS level FROM area_panel
  UNION ALL SELECT 'pca_month', pca_month, concat_ws('_', area_id, month) FROM area_panel
  UNION ALL SELECT 'datetime_region', datetime_region, concat_ws('_', date, region_code)
  FROM area_panel JOIN (SELECT area_id, region_code FROM areas) USING (area_id)
), levels AS (SELECT id_column, level, count(DISTINCT id) > 1 AS split FROM ids GROUP BY ALL
), owners AS (SELECT id_column, id, count(DISTINCT level) > 1 AS shared FROM ids GROUP BY ALL)
SELECT id_column, count(DISTINCT id) AS n_ids, count(DISTINCT level) AS n_levels,
       count(DISTINCT level) FILTER (WHERE split) AS n_split, count(DISTINCT id) FILTER (WHERE shared) AS n_shared,
       count(*) FILTER (WHERE split OR shared) AS n_rows, NOT bool_or(split OR shared) AS sound
FROM ids JOIN levels USING (id_column, level) JOIN owners USING (id_column, id) GROUP BY id_column
"""


@small_table
def audit_effect_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether the delivered cluster and effect ids stand for area by month, area by calendar month and region by day.

    A level is split if it carries several ids; an id is shared if it occurs in several levels.  Every pair of an id and
    a level that either concerns is written to ``findings`` under ``out_dir`` (by default a new folder of this run).
    An empty panel gives three sound rows of zeros.
    """
    areas = read_table(spark, data_dir, "areas").select("area_id", "region_code")
    rows = staged_panel(spark, data_dir).join(areas, "area_id")
    levels = {"cluster": ("area_id", "period"), "pca_month": ("area_id", "month"), "datetime_region": ("date", "region_code")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("id_column"), F.col(name).cast("long").alias("id"), composite_key(*parts).alias("level"))
                               for name, parts in levels.items()]))
    pairs = keep(rows.select(each.alias("p")).groupBy("p.id_column", "p.id", "p.level").agg(F.count(F.lit(1)).alias("n")))
    split = pairs.groupBy("id_column", "level").agg((F.count(F.lit(1)) > 1).alias("split"))
    shared = pairs.groupBy("id_column", "id").agg((F.count(F.lit(1)) > 1).alias("shared"))
    marked = keep(pairs.join(split, ["id_column", "level"]).join(shared, ["id_column", "id"]))
    marked.where("split or shared").write.parquet(f"{out_dir or run_folder(spark, 'audit_effect_ids')}/findings")
    found = marked.groupBy("id_column").agg(
        F.count_distinct("id").alias("n_ids"), F.count_distinct("level").alias("n_levels"),
        F.count_distinct(F.when(F.col("split"), F.col("level"))).alias("n_split"),
        F.count_distinct(F.when(F.col("shared"), F.col("id"))).alias("n_shared"),
        F.sum(F.when(F.col("split") | F.col("shared"), F.col("n"))).alias("n_rows"))
    counts = ["n_ids", "n_levels", "n_split", "n_shared", "n_rows"]
    return (spark.createDataFrame([(name,) for name in levels], "id_column string").join(found, "id_column", "left")
            .select("id_column", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts)).withColumn("sound", F.expr("n_split = 0 and n_shared = 0")))
