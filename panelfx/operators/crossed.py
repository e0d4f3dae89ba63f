"""Regression of an outcome on one regressor absorbing two crossed effects, by iteration.

Used when both effects have too many levels for explicit columns (for example area by
calendar month crossed with region by day).  Within a cell of both effects every row
shares both effects, so the projection on the effects depends only on cell moments:

1. Rows are reduced to pieces per (effect a, effect b, cluster) with sums of w, w*y,
   w*x, w*y*y, w*x*x, w*x*y (one hash aggregate with map-side partial sums).
2. The effects are found by conjugate gradients on one number per level of the effect with fewer levels.  The
   cells stay where they are, partitioned by the other effect: a step brings the levels' numbers to the cells,
   takes out the other effect's means and returns one partial sum per level and partition that holds it, so cells are
   never shuffled again.  Levels of the other effect that start with the same partner lie side by side, which keeps
   the partial sums few however many partitions there are.  A few sums per step reach the driver.  Badly connected
   effects need about as many steps as the longest chain of levels, where plain alternating sweeps need the square of it.
3. Each piece's fitted part, the sum of its two effects, turns the piece sums into within cross-products per
   cluster; the coefficient and the cluster scores follow from them.

Clusters need not nest in either effect.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelfx.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


@dataclass
class CrossedFit:
    coef: float | None
    se: float | None
    n_obs: int
    n_clusters: int
    steps: int
    n_effects: int | None = None


#: Up to so many levels are handed to every task; more are joined by shuffles.
LEVELS_TO_ALL = 1_000_000


def _joined(table: DataFrame, levels: DataFrame, key: str, n: int) -> DataFrame:
    return table.join(F.broadcast(levels) if n <= LEVELS_TO_ALL else levels, key)


def _side_by_side(pieces: DataFrame, many: str, few: str, n: int, parts: int) -> DataFrame:
    """``pieces`` in ``parts`` partitions that hold levels of ``many`` whole, those with common partners in ``few`` together.

    Adds ``_many``, a struct of the level's smallest partner and the level, by which the rows are
    partitioned; ``n`` is about the number of levels of ``many``.
    """
    first = pieces.groupBy(many).agg(F.min(few).alias("_near"))
    return _joined(pieces, first, many, n).withColumn("_many", F.struct("_near", F.col(many).alias("level"))).repartitionByRange(parts, "_many")


def _demeaned(cells: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Remove the weighted mean of ``columns`` within each level of ``key``."""
    by = Window.partitionBy(key)
    return cells.withColumns({c: F.col(c) - F.sum(F.col("W") * F.col(c)).over(by) / F.sum("W").over(by) for c in columns})


def _effects(cells: DataFrame, a: str, b: str, n: int, columns: list[str], tol: float) -> tuple[DataFrame, DataFrame, int]:
    """The effects of ``a`` and of ``b`` that fit ``columns`` best, a table for each, and the steps taken.

    ``cells`` are partitioned by ``a``; ``n`` is about the number of levels of ``b``.  With M the means by b of what is left after
    demeaning by a, the effects of b solve M(column - effect) = 0.  Steps end when this, computed anew, is ``tol`` times
    the column's size or less, or stops shrinking.
    """
    w = F.col("W")

    def means(table: DataFrame, names: list[str]) -> DataFrame:
        """M of ``names``, and the sums of squares behind it (``_q``)."""
        return _demeaned(table, a, names).groupBy(b).agg(
            F.sum(w).alias("W"), *[(F.sum(w * F.col(c)) / F.sum(w)).alias(c) for c in names], *[F.sum(w * F.col(c) * F.col(c)).alias(f"{c}_q") for c in names])

    def sums(table: DataFrame, values: list[str]) -> list[list[float]]:
        row = table.agg(*[F.coalesce(F.sum(F.expr(v.replace("@", c))), F.lit(0.0)) for c in columns for v in values]).first()
        return [list(row[k * len(values):(k + 1) * len(values)]) for k in range(len(columns))]

    found = cells.groupBy(b).agg(*[F.lit(0.0).alias(f"{c}_e") for c in columns]).checkpoint()
    steps, last, whole = 0, [float("inf")] * len(columns), None
    while True:
        # (Re)start from the true remainder, so that rounding errors don't add up.
        rest = _joined(cells, found, b, n).withColumns({c: F.col(c) - F.col(f"{c}_e") for c in columns})
        state = means(rest, columns).join(found, b).select(
            b, "W", *[F.col(x.replace("@", c)).alias(y.replace("@", c)) for c in columns for x, y in (("@_e", "@_e"), ("@", "@_r"), ("@", "@_p"), ("@_q", "@_q"))]).checkpoint()
        size = sums(state, ["@_q", "W * @_r * @_r"])
        log.info("crossed effects: %d steps, remainders %s", steps, [r for _, r in size])
        whole = whole or [y for y, _ in size]
        if all(r <= tol * tol * y or r >= before / 4 for (_, r), y, before in zip(size, whole, last)):
            others = rest.groupBy(a).agg(*[(F.sum(w * F.col(c)) / F.sum(w)).alias(f"{c}_o") for c in columns]).checkpoint()
            return others, found, steps
        last = [r for _, r in size]
        goal = [tol * tol * y / 16 for y in whole]
        left = [True]
        while any(left):
            ahead = state.select(b, *[F.col(f"{c}_p").alias(f"{c}_v") for c in columns])
            moved = means(_joined(cells.select(a, b, "W"), ahead, b, n), [f"{c}_v" for c in columns])
            state = state.join(moved.select(b, *[f"{c}_v" for c in columns]), b).checkpoint()
            update, left = {}, []
            for c, (rr, pv, rv, vv), enough in zip(columns, sums(state, ["W * @_r * @_r", "W * @_p * @_v", "W * @_r * @_v", "W * @_v * @_v"]), goal):
                pace = rr / pv if pv > 0 and rr > enough else 0.0
                after = max(rr - 2 * pace * rv + pace * pace * vv, 0.0)
                less = F.col(f"{c}_r") - F.lit(pace) * F.col(f"{c}_v")
                update |= {f"{c}_e": F.col(f"{c}_e") + F.lit(pace) * F.col(f"{c}_p"), f"{c}_r": less,
                           f"{c}_p": less + F.lit(after / rr if rr > 0 else 0.0) * F.col(f"{c}_p")}
                left.append(pace > 0 and after > enough)
            steps += 1
            state = state.select(b, "W", *[v.alias(k) for k, v in update.items()])
        found = state.select(b, *[f"{c}_e" for c in columns])


def linked_groups(cells: DataFrame, a: str, b: str, n: int) -> int:
    """Number of groups of levels that shared cells link, directly or through others.

    ``cells`` and ``n`` are as for ``_effects``.  Each sweep hands every level of ``b`` the smallest label of its neighbours;
    sweeps grow with the longest chain of links.
    """
    labels = cells.select(b).distinct().withColumn("_label", F.xxhash64(b))
    before = None
    while True:
        for _ in range(2):
            near = _joined(cells.select(a, b), labels, b, n).withColumn("_label", F.min("_label").over(Window.partitionBy(a)))
            labels = near.groupBy(b).agg(F.min("_label").alias("_label"))
        labels = labels.checkpoint()
        now = labels.agg(F.count_distinct("_label"), F.sum(F.col("_label").cast("decimal(38,0)"))).first()
        if now == before:
            return now[0]
        before = now


def crossed_regression(df: DataFrame, y: str, x: str, a: str, b: str, weight: str | None = None,
                       cluster: str | None = None, tol: float = 1e-10, count_effects: bool = False) -> CrossedFit:
    """Coefficient of ``x`` in the weighted regression of ``y`` on ``x`` absorbing ``a`` and ``b``.

    The coefficient is None if the effects explain ``x`` entirely.  With ``count_effects`` the standard error's
    factor counts the effects (levels less linked groups) as parameters; it is None where nothing is left to estimate it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    rows = df.where(yy.isNotNull() & xx.isNotNull() & F.col(a).isNotNull() & F.col(b).isNotNull()
                    & (w > 0 if weight else F.lit(True)))
    clu = F.col(cluster) if cluster else F.lit(0)
    pieces = (rows.groupBy(a, b, clu.alias("_clu"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("W"), F.sum(w * yy).alias("Sy"),
                   F.sum(w * xx).alias("Sx"), F.sum(w * xx * xx).alias("Sxx"), F.sum(w * xx * yy).alias("Sxy"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    held = [pieces]
    try:
        levels = dict(zip((a, b), pieces.agg(F.approx_count_distinct(a), F.approx_count_distinct(b)).first()))
        many, few = sorted((a, b), key=levels.get, reverse=True)
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        cells = (_side_by_side(pieces.select(a, b, "W", "Sy", "Sx"), many, few, levels[many], parts).groupBy("_many", few)
                 .agg(F.sum("W").alias("W"), (F.sum("Sy") / F.sum("W")).alias("y"), (F.sum("Sx") / F.sum("W")).alias("x"))
                 .select("_many", F.col(few).alias("_few"), "W", F.col("y").alias("_y"), F.col("x").alias("_x"))
                 .sortWithinPartitions("_many").persist(StorageLevel.MEMORY_AND_DISK))
        held.append(cells)
        others, found, steps = _effects(cells, "_many", "_few", levels[few], ["_y", "_x"], tol)
        others = others.withColumn("_many", F.col("_many.level"))
        p = _joined(pieces.withColumnsRenamed({many: "_many", few: "_few"}), found, "_few", levels[few])
        p = _joined(p, others, "_many", levels[many]).withColumns({"py": F.col("_y_e") + F.col("_y_o"), "px": F.col("_x_e") + F.col("_x_o")})
        sxy = F.col("Sxy") - F.col("px") * F.col("Sy") - F.col("py") * F.col("Sx") + F.col("W") * F.col("px") * F.col("py")
        sxx = F.col("Sxx") - 2 * F.col("px") * F.col("Sx") + F.col("W") * F.col("px") * F.col("px")
        clusters = p.groupBy("_clu").agg(F.sum(sxy).alias("_sxy"), F.sum(sxx).alias("_sxx"), F.sum("n").alias("n"), F.sum("Sxx").alias("Sxx")).checkpoint()
        tot = clusters.agg(F.sum("_sxy"), F.sum("_sxx"), F.sum("n"), F.count("_clu"), F.sum("Sxx")).first()
        n_obs, G = int(tot[2] or 0), int(tot[3] or 0)
        effects = None
        if count_effects:
            effects = others.count() + found.count() - (linked_groups(cells, "_many", "_few", levels[few]) if n_obs else 0)
    finally:
        for table in held:
            table.unpersist()
    if not tot[1] or tot[1] <= 1e-12 * tot[4]:
        return CrossedFit(None, None, n_obs, G, steps, effects)
    beta = tot[0] / tot[1]
    score = F.col("_sxy") - F.lit(beta) * F.col("_sxx")
    meat = clusters.agg(F.sum(score * score)).first()[0]
    if count_effects and (G < 2 or n_obs <= 1 + effects):
        return CrossedFit(float(beta), None, n_obs, G, steps, effects)
    m = (G / (G - 1) if G > 1 else 1.0) * ((n_obs - 1) / (n_obs - 1 - effects) if count_effects else 1.0)
    se = (m * meat) ** 0.5 / tot[1]
    return CrossedFit(float(beta), float(se), n_obs, G, steps, effects)
