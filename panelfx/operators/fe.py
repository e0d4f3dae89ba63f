"""Weighted least squares with absorbed fixed effects and cluster-robust errors.

Designs handled exactly, without iteration: one absorbed effect ``cell`` (unit,
cohort, or area by calendar month) nested in a ``group`` that may carry its own
slope on a covariate, plus explicit columns in declared order: an optional
intercept, the levels of a small shared factor (years), the levels of a term key
(event times, cohort-by-event cells) and continuous covariates.

How it runs on Spark:

1. Rows are reduced to moments per (group, cell, cluster, shared level, term)
   with one hash aggregate (map-side partial sums, so a hot unit never lands whole
   in one task).  The reduced table is bounded by units x periods, not by rows.
2. Summed over clusters, a group has at most its cells times the levels as rows, however many rows or
   clusters it covers.  These sums are hash-partitioned and sorted by group; each task turns some groups at
   a time into a within cross-product ``X'WX - sum_c s_c s_c'/W_c - sum_i r_i r_i'/q_i`` over the columns
   that occur in them, adds these up and emits the non-zero entries.  Spark sums the entries.
3. The driver solves the small system (size = columns, not rows) with a blocked
   Cholesky that drops, in declared order, every column dependent on earlier ones.
4. Cluster scores are formed per reduced row.  A row's absorbed part enters only through its cell's
   means projected on the requested contrasts, a few numbers per cell that are joined to the row, so
   no task holds a cell's or group's rows together.  Spark sums the scores per cluster, and their outer
   products are summed per partition.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfx import reuse
from panelfx.session import ship_package

DROP_TOLERANCE = 1e-9
SLOPE_TOLERANCE = 1e-12
#: Entries (rows times columns) of the arrays that a task forms at a time.
TABLE_ENTRIES = 1_000_000
#: Up to so many absorbed cells are handed to every task that predicts rows; more are joined by shuffles.
CELLS_TO_ALL = 1_000_000


@dataclass(frozen=True)
class Absorb:
    """Absorbed effects: indicators of ``cell`` and, optionally, a slope on ``slope`` per ``group``.

    Cells must be nested in groups (an area-by-month cell lies in one area).
    """
    cell: str
    group: str | None = None
    slope: str | None = None


@dataclass
class Design:
    outcomes: list[str]
    shared: str | None = None
    terms: list[str] | None = None
    covariates: list[str] = field(default_factory=list)
    absorb: Absorb | None = None
    weight: str | None = None
    cluster: str | None = None
    intercept: bool = False
    tags: list[str] = field(default_factory=list)   # extra keys carried through the reduction


@dataclass
class Fit:
    """A solved regression: small driver arrays plus lazy DataFrames for row-level use."""
    design: Design
    names: list                # regressor labels in declared order
    kinds: list[str]           # 'intercept' | 'shared' | 'term' | 'covariate'
    shared_levels: list
    term_levels: list
    kept: np.ndarray           # bool per regressor
    beta: np.ndarray           # (P, n_outcomes); NaN where dropped
    moments: np.ndarray        # full (K, K) within cross-product, regressors then outcomes
    n_obs: int
    sum_w: float
    n_clusters: int
    reduced: DataFrame         # moment rows per cluster
    sums: DataFrame            # moment rows over all clusters, partitioned and sorted by group
    spark_partitions: int

    @property
    def n_regressors(self) -> int:
        return len(self.names)

    def kept_index(self) -> np.ndarray:
        return np.flatnonzero(self.kept)

    def rss(self, k: int = 0) -> float:
        """Weighted sum of squared residuals of outcome ``k``."""
        P = self.n_regressors
        kk = self.kept_index()
        b = self.beta[kk, k]
        yy = self.moments[P + k, P + k]
        return float(yy - self.moments[P + k, kk] @ b)

    def bread(self) -> np.ndarray:
        kk = self.kept_index()
        return np.linalg.inv(self.moments[np.ix_(kk, kk)])


def _levels(df: DataFrame, cols: list[str]) -> list:
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    rows = present.select(*cols).distinct().collect()
    return sorted(tuple(r) for r in rows)


def _index_column(df: DataFrame, cols: list[str], levels: list, name: str) -> DataFrame:
    """Attach the position of each row's level (NULL when absent) via a join with the level list.

    The level list was collected and counted, so broadcasting it is safe.
    """
    spark = df.sparkSession
    schema = T.StructType([df.schema[c] for c in cols] + [T.StructField(name, T.IntegerType())])
    table = spark.createDataFrame([tuple(lv) + (i,) for i, lv in enumerate(levels)], schema)
    return df.join(F.broadcast(table), cols, "left")


def _pairs(n: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(n) for b in range(a, n)]


def _reduce(df: DataFrame, d: Design, cont: list[str]) -> DataFrame:
    """Moments per (group, cell, cluster, shared index, term index)."""
    w = F.col("_w")
    keys = ["_grp", "_cell", "_clu", "_s", "_t"] + list(d.tags)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(w).alias("W")]
    for j, c in enumerate(cont):
        aggs.append(F.sum(w * F.col(c)).alias(f"c{j}"))
    for a, b in _pairs(len(cont)):
        aggs.append(F.sum(w * F.col(cont[a]) * F.col(cont[b])).alias(f"cc{a}_{b}"))
    if d.absorb is not None and d.absorb.slope:
        x = F.col("_x")
        aggs += [F.sum(w * x).alias("x1"), F.sum(w * x * x).alias("x2")]
        for j, c in enumerate(cont):
            aggs.append(F.sum(w * x * F.col(c)).alias(f"xc{j}"))
    return df.groupBy(*keys).agg(*aggs)


def _cell_key(a: Absorb) -> Column:
    return F.xxhash64(*([a.group] if a.group else []), a.cell)


def _over_clusters(reduced: DataFrame, d: Design) -> DataFrame:
    """The moments summed over clusters and tags."""
    a = d.absorb
    if not d.tags and (not d.cluster or a and d.cluster in (a.cell, a.group)):
        return reduced
    keys = ["_grp", "_cell", "_s", "_t"]
    return reduced.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in reduced.columns if c not in (*keys, "_clu", *d.tags)])


def _prepare(df: DataFrame, d: Design) -> tuple[DataFrame, list, list, list[str]]:
    cont = list(d.covariates) + list(d.outcomes)
    needed = [F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in cont]
    if d.weight:
        needed.append(F.col(d.weight).isNotNull())
    if d.absorb is not None and d.absorb.slope:
        needed.append(F.col(d.absorb.slope).isNotNull())
    cond = needed[0]
    for c in needed[1:]:
        cond = cond & c
    rows = df.where(cond)
    shared_levels = _levels(rows, [d.shared]) if d.shared else []
    term_levels = _levels(rows, list(d.terms)) if d.terms else []
    if d.shared:
        rows = _index_column(rows, [d.shared], shared_levels, "_s")
    else:
        rows = rows.withColumn("_s", F.lit(None).cast("int"))
    if d.terms:
        rows = _index_column(rows, list(d.terms), term_levels, "_t")
    else:
        rows = rows.withColumn("_t", F.lit(None).cast("int"))
    a = d.absorb
    rows = rows.withColumns({
        "_w": F.col(d.weight).cast("double") if d.weight else F.lit(1.0),
        "_cell": _cell_key(a) if a else F.lit(0).cast("long"),
        # Without absorbed effects nothing has to stay together, so rows spread by all keys.
        "_grp": F.xxhash64(F.col(a.group or a.cell)) if a else F.xxhash64("_s", "_t", *([d.cluster] if d.cluster else [])),
        "_clu": F.xxhash64(F.col(d.cluster)) if d.cluster else F.lit(0).cast("long"),
        "_x": F.col(a.slope).cast("double") if a and a.slope else F.lit(0.0),
    })
    return rows, shared_levels, term_levels, cont


class _Layout:
    """Column positions: [intercept] + shared levels + term levels + covariates + outcomes."""

    def __init__(self, d: Design, n_shared: int, n_terms: int):
        self.off_s = 1 if d.intercept else 0
        self.off_t = self.off_s + n_shared
        self.off_c = self.off_t + n_terms
        self.n_cont = len(d.covariates) + len(d.outcomes)
        self.P = self.off_c + len(d.covariates)
        self.K = self.off_c + self.n_cont
        self.intercept = d.intercept
        self.absorbed = d.absorb is not None
        self.slope = d.absorb is not None and d.absorb.slope is not None


def _narrowed(pdf: pd.DataFrame, lay: _Layout) -> tuple[pd.DataFrame, _Layout, np.ndarray]:
    """The table with its levels numbered anew, the layout of the columns that occur in it, and their positions in ``lay``."""
    held, own = {}, copy.copy(lay)
    for c in ("_s", "_t"):
        codes = pdf[c].to_numpy(float)
        there = ~np.isnan(codes)
        held[c], codes[there] = np.unique(codes[there].astype(int), return_inverse=True)
        pdf = pdf.assign(**{c: codes})
    own.off_t = own.off_s + len(held["_s"])
    own.off_c = own.off_t + len(held["_t"])
    own.P, own.K = own.off_c + lay.P - lay.off_c, own.off_c + lay.n_cont
    return pdf, own, np.concatenate([np.arange(lay.off_s), lay.off_s + held["_s"], lay.off_t + held["_t"], np.arange(lay.off_c, lay.K)]).astype(int)


def _dense_rows(pdf: pd.DataFrame, lay: _Layout, prefix: str, weight_col: str | None):
    """Per reduced row: the sum over its rows of weight * X (or weight * x * X)."""
    H = len(pdf)
    A = np.zeros((H, lay.K))
    base = pdf[weight_col].to_numpy(float) if weight_col else None
    if base is not None:
        if lay.intercept:
            A[:, 0] = base
        s = pdf["_s"].to_numpy()
        t = pdf["_t"].to_numpy()
        hs = ~pd.isna(s)
        ht = ~pd.isna(t)
        A[np.flatnonzero(hs), lay.off_s + s[hs].astype(int)] = base[hs]
        A[np.flatnonzero(ht), lay.off_t + t[ht].astype(int)] = base[ht]
    for j in range(lay.n_cont):
        A[:, lay.off_c + j] = pdf[f"{prefix}{j}"].to_numpy(float)
    return A


def _group_sum(keys: np.ndarray, M: np.ndarray):
    uniq, inv = np.unique(keys, return_inverse=True)
    out = np.zeros((len(uniq),) + M.shape[1:])
    np.add.at(out, inv, M)
    return uniq, inv, out


def _cell_and_slope(pdf: pd.DataFrame, lay: _Layout):
    """Cell sums, cell means, slope vectors per reduced row (aligned to rows)."""
    A = _dense_rows(pdf, lay, "c", "W")
    W = pdf["W"].to_numpy(float)
    cells, cinv, S = _group_sum(pdf["_cell"].to_numpy(), A)
    Wc = np.bincount(cinv, weights=W)
    out = {"A": A, "W": W, "cinv": cinv, "S": S, "Wc": Wc}
    if lay.slope:
        B = _dense_rows(pdf, lay, "xc", "x1")
        x1 = pdf["x1"].to_numpy(float)
        x2 = pdf["x2"].to_numpy(float)
        X1c = np.bincount(cinv, weights=x1)
        X2c = np.bincount(cinv, weights=x2)
        xbar = np.divide(X1c, Wc, out=np.zeros_like(X1c), where=Wc > 0)
        cell_grp = np.zeros(len(cells), dtype=np.int64)
        cell_grp[cinv] = pdf["_grp"].to_numpy()
        groups, ginv_cell = np.unique(cell_grp, return_inverse=True)
        qc = X2c - xbar * X1c
        q = np.bincount(ginv_cell, weights=qc)
        R = np.zeros((len(groups), lay.K))
        ginv_row = ginv_cell[cinv]
        np.add.at(R, ginv_row, B)
        np.add.at(R, ginv_cell, -xbar[:, None] * S)
        scale = np.bincount(ginv_cell, weights=X2c)
        ok = q > SLOPE_TOLERANCE * np.maximum(scale, 1e-300)
        rho = np.zeros_like(R)
        rho[ok] = R[ok] / q[ok, None]
        out.update(B=B, x1=x1, x2=x2, xbar=xbar, R=R, q=q, ok=ok, rho=rho, ginv_row=ginv_row, ginv_cell=ginv_cell)
    return out


def whole_groups(batches: Iterator[pd.DataFrame], most_rows: int) -> Iterator[pd.DataFrame]:
    """Cut a partition sorted by _grp into tables of whole groups with about ``most_rows`` rows.

    What a task turns into arrays is bounded by this and by its largest group, whatever the size of the
    partition and of its batches.
    """
    held, size, last = [], 0, None
    for batch in batches:
        if not len(batch):
            continue
        groups = batch["_grp"].to_numpy()
        begins = np.flatnonzero(np.concatenate([[last is not None and groups[0] != last], groups[1:] != groups[:-1]]))
        start, last = 0, groups[-1]
        for begin in begins.tolist():
            if size + begin - start >= most_rows:
                yield pd.concat([*held, batch.iloc[start:begin]], ignore_index=True)
                held, size, start = [], 0, begin
        held.append(batch.iloc[start:])
        size += len(batch) - start
    if held:
        yield pd.concat(held, ignore_index=True)


def _tables(batches: Iterator[pd.DataFrame], lay: _Layout) -> Iterator[tuple[pd.DataFrame, _Layout, np.ndarray]]:
    for pdf in whole_groups(batches, max(1, TABLE_ENTRIES // lay.K)):
        yield _narrowed(pdf, lay)


def _moment_partials(lay: _Layout):
    """The non-zero entries of each task's share of the within cross-product."""
    def run(batches):
        total = np.zeros((lay.K, lay.K))
        for pdf, own, columns in _tables(batches, lay):
            total[np.ix_(columns, columns)] += part(pdf, own)
        ii, jj = np.nonzero(np.triu(total))
        yield pd.DataFrame({"i": ii.astype(np.int32), "j": jj.astype(np.int32), "v": total[ii, jj]})

    def part(pdf, lay):
        st = _cell_and_slope(pdf, lay)
        A, W = st["A"], st["W"]
        # Raw X'WX: indicator blocks from W, indicator-continuous from weighted sums,
        # continuous-continuous from the paired sums.
        E = np.zeros_like(A)
        nz = W > 0
        E[nz, :lay.off_c] = A[nz, :lay.off_c] / W[nz, None]
        M = (E * W[:, None]).T @ E
        C = np.zeros_like(A)
        C[:, lay.off_c:] = A[:, lay.off_c:]
        M += E.T @ C + C.T @ E
        for a, b in _pairs(lay.n_cont):
            v = pdf[f"cc{a}_{b}"].to_numpy(float).sum()
            M[lay.off_c + a, lay.off_c + b] += v
            if a != b:
                M[lay.off_c + b, lay.off_c + a] += v
        if lay.absorbed:
            S, Wc = st["S"], st["Wc"]
            good = Wc > 0
            M -= (S[good] / Wc[good, None]).T @ S[good]
            if lay.slope:
                R, q, ok = st["R"], st["q"], st["ok"]
                M -= (R[ok] / q[ok, None]).T @ R[ok]
        return M
    return run


def ordered_cholesky_keep(M: np.ndarray, tol: float = DROP_TOLERANCE, block: int = 64) -> np.ndarray:
    """Columns kept when each column dependent on earlier ones (in order) is dropped.

    A blocked right-looking Cholesky: within a panel, columns are eliminated one by
    one; the trailing matrix is updated once per panel with a matrix product.
    """
    P = M.shape[0]
    A = np.array(M, dtype=float, copy=True)
    diag0 = np.diag(M).copy()
    keep = np.zeros(P, dtype=bool)
    for start in range(0, P, block):
        end = min(start + block, P)
        L = np.zeros((P - start, end - start))
        for k, j in enumerate(range(start, end)):
            a = A[j:, j] - L[j - start:, :k] @ L[j - start, :k]
            pivot = a[0]
            if diag0[j] <= 0 or pivot <= tol * diag0[j]:
                continue
            keep[j] = True
            L[j - start:, k] = a / np.sqrt(pivot)
        if end < P:
            Lt = L[end - start:, :]
            A[end:, end:] -= Lt @ Lt.T
    return keep


def fit(df: DataFrame, design: Design, partitions: int | None = None) -> Fit:
    """Fit the regression of every outcome on the design; see the module notes."""
    ship_package(df.sparkSession)
    rows, shared_levels, term_levels, cont = _prepare(df, design)
    lay = _Layout(design, len(shared_levels), len(term_levels))
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    reduced = reuse.keep(_reduce(rows, design, cont), outside=True)
    sums = reuse.keep(_over_clusters(reduced, design).repartition(n_parts, "_grp").sortWithinPartitions("_grp"), outside=True)
    # At most K(K+1)/2 summed entries reach the driver, as Arrow batches.
    entries = (sums.mapInPandas(_moment_partials(lay), "i int, j int, v double")
               .groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    M = np.zeros((lay.K, lay.K))
    ii, jj, vv = entries["i"].to_numpy(), entries["j"].to_numpy(), entries["v"].to_numpy()
    M[ii, jj] = vv
    M[jj, ii] = vv
    totals = reduced.agg(F.sum("n"), F.sum("W"), F.count_distinct("_clu")).first()
    P = lay.P
    keep = ordered_cholesky_keep(M[:P, :P])
    kk = np.flatnonzero(keep)
    beta = np.full((P, len(design.outcomes)), np.nan)
    if len(kk):
        Mkk = M[np.ix_(kk, kk)]
        beta[kk, :] = np.linalg.solve(Mkk, M[np.ix_(kk, np.arange(P, lay.K))])
    names, kinds = [], []
    if design.intercept:
        names.append("_cons")
        kinds.append("intercept")
    names += list(shared_levels)
    kinds += ["shared"] * len(shared_levels)
    names += list(term_levels)
    kinds += ["term"] * len(term_levels)
    names += list(design.covariates)
    kinds += ["covariate"] * len(design.covariates)
    return Fit(design=design, names=names, kinds=kinds, shared_levels=shared_levels, term_levels=term_levels,
               kept=keep, beta=beta, moments=M, n_obs=int(totals[0] or 0), sum_w=float(totals[1] or 0.0),
               n_clusters=int(totals[2] or 0), reduced=reduced, sums=sums, spark_partitions=n_parts)


def _cell_values(fit_: Fit, vectors: np.ndarray) -> DataFrame:
    """Per absorbed cell, with the columns of ``vectors`` (K x n): the mean design row times each (``_m``), its group's
    slope vector times each (``_g``, zeros without a slope), the mean of the slope's covariate and a shared level it holds."""
    lay = _Layout(fit_.design, len(fit_.shared_levels), len(fit_.term_levels))

    def run(batches):
        for pdf, own, columns in _tables(batches, lay):
            st = _cell_and_slope(pdf, own)
            n_c = len(st["Wc"])
            m = np.zeros((n_c, own.K))
            g = st["Wc"] > 0
            m[g] = st["S"][g] / st["Wc"][g, None]
            cell_keys = np.zeros(n_c, dtype=np.int64)
            cell_keys[st["cinv"]] = pdf["_cell"].to_numpy()
            slope = st["rho"][st["ginv_cell"]] @ vectors[columns] if own.slope else np.zeros((n_c, vectors.shape[1]))
            held = m[:, own.off_s:own.off_t] > 0
            level = columns[own.off_s + held.argmax(axis=1)] - lay.off_s if held.shape[1] else np.zeros(n_c, dtype=np.int64)
            yield pd.DataFrame({"_cell": cell_keys, "_m": list(m @ vectors[columns]), "_g": list(slope),
                                "_xbar": st["xbar"] if own.slope else np.zeros(n_c), "_level": level})

    return fit_.sums.mapInPandas(run, "_cell long, _m array<double>, _g array<double>, _xbar double, _level long")


def _with_cells(fit_: Fit, vectors: np.ndarray) -> DataFrame:
    """The reduced rows with their cells' values; without absorbed effects these are missing."""
    if fit_.design.absorb is None:
        return fit_.reduced
    return fit_.reduced.join(_cell_values(fit_, vectors).drop("_level"), "_cell")


def _row_values(pdf: pd.DataFrame, lay: _Layout, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per reduced row, each with a column per vector: its indicators, its cell's mean design row and its group's
    slope vector times the vectors; then its cell's mean of the slope's covariate."""
    E = np.zeros((len(pdf), vectors.shape[1]))
    if lay.intercept:
        E += vectors[0]
    for c, offset in (("_s", lay.off_s), ("_t", lay.off_t)):
        codes = pdf[c].to_numpy(float)
        there = ~np.isnan(codes)
        E[there] += vectors[offset + codes[there].astype(int)]
    E[pdf["W"].to_numpy(float) <= 0] = 0.0
    if not lay.absorbed:
        return E, np.zeros_like(E), np.zeros_like(E), np.zeros(len(pdf))
    return E, np.vstack(pdf["_m"].to_numpy()), np.vstack(pdf["_g"].to_numpy()), pdf["_xbar"].to_numpy(float)


def _continuous(pdf: pd.DataFrame, lay: _Layout, prefix: str) -> np.ndarray:
    return np.column_stack([pdf[f"{prefix}{j}"].to_numpy(float) for j in range(lay.n_cont)])


def _score_partials(lay: _Layout, vectors: np.ndarray):
    """Per batch of reduced rows and cluster: the score projected on the contrasts.

    ``vectors`` has the residual's coefficients (minus the fit's, 1 for the outcome), then the contrasts' projections.
    """
    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield part(pdf)

    def part(pdf):
        E, m, g, xbar = _row_values(pdf, lay, vectors)
        W, C, own = pdf["W"].to_numpy(float), _continuous(pdf, lay, "c"), vectors[lay.off_c:]
        b, proj = own[:, 0], own[:, 1:]
        # sum over rows of w * C * (C . b)
        CCb = np.zeros_like(C)
        for a in range(lay.n_cont):
            for c in range(lay.n_cont):
                CCb[:, a] += pdf[f"cc{min(a, c)}_{max(a, c)}"].to_numpy(float) * b[c]
        kappa = E[:, 0] - m[:, 0] + xbar * g[:, 0]
        F_ = E[:, 1:] - m[:, 1:] + xbar[:, None] * g[:, 1:]
        psi = F_ * (kappa * W + C @ b)[:, None] + (kappa[:, None] * C + CCb) @ proj
        if lay.slope:
            x1, x2, xC, gamma = pdf["x1"].to_numpy(float), pdf["x2"].to_numpy(float), _continuous(pdf, lay, "xc"), g[:, 0]
            psi -= F_ * (gamma * x1)[:, None] + gamma[:, None] * (xC @ proj)
            psi -= g[:, 1:] * (kappa * x1 + xC @ b - gamma * x2)[:, None]
        clusters, _, total = _group_sum(pdf["_clu"].to_numpy(), psi)
        return pd.DataFrame({"_clu": clusters, **{f"p{j}": total[:, j] for j in range(total.shape[1])}})
    return run


def _outer_partials(n_a: int):
    def run(batches):
        acc = np.zeros((n_a, n_a))
        seen = False
        for b in batches:
            if len(b) == 0:
                continue
            seen = True
            Psi = b[[f"p{j}" for j in range(n_a)]].to_numpy(float)
            acc += Psi.T @ Psi
        if seen:
            yield pd.DataFrame({"m": [acc.ravel().tolist()]})
    return run


def _residual_vector(fit_: Fit, lay: _Layout, outcome: int) -> np.ndarray:
    """What turns a row of regressors and outcomes into the residual of ``outcome``."""
    b, kk = np.zeros(lay.K), fit_.kept_index()
    b[kk] = -fit_.beta[kk, outcome]
    b[lay.P + outcome] = 1.0
    return b


def contrast_vcov(fit_: Fit, contrasts: np.ndarray, outcome: int = 0, small_sample: float | None = None,
                  k_params: int | None = None) -> np.ndarray:
    """Cluster-robust covariance of ``contrasts' beta`` (contrasts: P x n_a over all regressors).

    Scores are projected on ``bread @ contrasts`` per reduced row, summed per cluster
    by Spark, and their outer products summed per partition.  The factor defaults to
    ``G/(G-1) * (N-1)/(N-K)`` with ``K`` from ``k_params``.
    """
    lay = _Layout(fit_.design, len(fit_.shared_levels), len(fit_.term_levels))
    kk = fit_.kept_index()
    a_k = contrasts[kk, :]
    proj = fit_.bread() @ a_k
    n_a = proj.shape[1]
    vectors = np.zeros((lay.K, 1 + n_a))
    vectors[:, 0] = _residual_vector(fit_, lay, outcome)
    vectors[kk, 1:] = proj
    schema = "_clu long, " + ", ".join(f"p{j} double" for j in range(n_a))
    scores = _with_cells(fit_, vectors).mapInPandas(_score_partials(lay, vectors), schema)
    per_cluster = scores.groupBy("_clu").agg(*[F.sum(f"p{j}").alias(f"p{j}") for j in range(n_a)])
    parts = per_cluster.mapInPandas(_outer_partials(n_a), "m array<double>").collect()
    meat = np.zeros((n_a, n_a))
    for r in parts:
        meat += np.asarray(r["m"]).reshape(n_a, n_a)
    if small_sample is None:
        G, N = fit_.n_clusters, fit_.n_obs
        K = k_params if k_params is not None else int(fit_.kept.sum())
        small_sample = (G / (G - 1) if G > 1 else 1.0) * ((N - 1) / (N - K) if N > K else 1.0)
    return small_sample * meat


def term_table(fit_: Fit, vcov: np.ndarray | None, which: str = "term", outcome: int = 0) -> pd.DataFrame:
    """Coefficient and SE per regressor of a kind; NaN for dropped ones."""
    idx = [i for i, k in enumerate(fit_.kinds) if k == which]
    coef = fit_.beta[idx, outcome]
    se = np.full(len(idx), np.nan)
    if vcov is not None:
        se = np.sqrt(np.clip(np.diag(vcov), 0, None))
        se = np.where(np.isnan(coef), np.nan, se)
    return pd.DataFrame({"name": [fit_.names[i] for i in idx], "coef": coef, "se": se})


def selector(fit_: Fit, which: str) -> np.ndarray:
    """Contrast matrix picking each regressor of a kind (columns in level order)."""
    idx = [i for i, k in enumerate(fit_.kinds) if k == which]
    S = np.zeros((fit_.n_regressors, len(idx)))
    for j, i in enumerate(idx):
        S[i, j] = 1.0 if fit_.kept[i] else 0.0
    return S


def shared_components(fit_: Fit) -> np.ndarray:
    """For each level of the shared effect, the first level that absorbed cells connect it with.

    Two levels have a nonzero cross moment after absorption when a cell holds both.  Effects
    compare only within a component, so a cell's prediction means nothing in another one.
    """
    lay = _Layout(fit_.design, len(fit_.shared_levels), len(fit_.term_levels))
    linked = fit_.moments[lay.off_s:lay.off_t, lay.off_s:lay.off_t] != 0
    np.fill_diagonal(linked, True)
    component = np.arange(len(linked))
    while len(linked):
        reached = np.where(linked, component[None, :], len(linked)).min(axis=1)
        if np.array_equal(reached, component):
            break
        component = reached
    return component


def cell_effects(fit_: Fit, outcome: int = 0) -> DataFrame:
    """Per absorbed cell: mean-shift ``alpha`` and, with a slope, the cell mean of x and slope;
    ``part`` is the component of shared levels that the cell belongs to."""
    lay = _Layout(fit_.design, len(fit_.shared_levels), len(fit_.term_levels))
    cells = _cell_values(fit_, _residual_vector(fit_, lay, outcome)[:, None])
    component = shared_components(fit_)
    part = F.get(F.lit(component.tolist()), F.col("_level").cast("int")).cast("long") if len(component) else F.lit(0).cast("long")
    return cells.select("_cell", F.get("_m", F.lit(0)).alias("_alpha"), "_xbar", F.get("_g", F.lit(0)).alias("_gamma"), part.alias("_part"))


def _lookup(spark, idx_name: str, values: np.ndarray, name: str) -> DataFrame:
    data = [(int(i), float(v)) for i, v in enumerate(values) if not np.isnan(v)]
    schema = T.StructType([T.StructField(idx_name, T.IntegerType()), T.StructField(name, T.DoubleType())])
    return F.broadcast(spark.createDataFrame(data, schema))


def fitted_part(fit_: Fit, rows: DataFrame, outcome: int = 0) -> DataFrame:
    """Add ``_fit``: the fitted value of outcome ``outcome`` for any rows (NULL if not predictable).

    The prediction is the explicit part ``X beta`` plus the row's cell effect (and its
    group slope times the covariate's deviation from the cell mean), joined from the
    fitted cells.  Rows in cells, shared levels or terms unseen in the fit get NULL, and so do
    rows whose cell and shared level no chain of cells connects.
    """
    d = fit_.design
    spark = rows.sparkSession
    out = rows
    if d.shared:
        out = _index_column(out, [d.shared], fit_.shared_levels, "_s")
    if d.terms:
        out = _index_column(out, list(d.terms), fit_.term_levels, "_t")
    xb = F.lit(0.0)
    lay = _Layout(d, len(fit_.shared_levels), len(fit_.term_levels))
    beta = fit_.beta[:, outcome]
    if d.intercept:
        xb = xb + F.lit(float(np.nan_to_num(beta[0])))
    if d.shared:
        bs = beta[lay.off_s:lay.off_t].copy()
        bs[~fit_.kept[lay.off_s:lay.off_t]] = 0.0
        if d.absorb is None:
            bs[fit_.moments.diagonal()[lay.off_s:lay.off_t] <= 0] = np.nan
        out = out.join(_lookup(spark, "_s", bs, "_bs"), "_s", "left")
        xb = xb + F.col("_bs")
    if d.terms:
        bt = beta[lay.off_t:lay.off_c].copy()
        out = out.join(_lookup(spark, "_t", bt, "_bt"), "_t", "left")
        xb = xb + F.when(F.col("_t").isNull(), F.lit(0.0)).otherwise(F.col("_bt"))
    for j, c in enumerate(d.covariates):
        xb = xb + F.lit(float(np.nan_to_num(beta[lay.off_c + j]))) * F.col(c)
    if d.absorb is not None:
        out = out.withColumn("_cell", _cell_key(d.absorb))
        cells = cell_effects(fit_, outcome)
        # Few cells go to every task, so that the rows stay where they are.
        few = fit_.sums.agg(F.approx_count_distinct("_cell")).first()[0] <= CELLS_TO_ALL
        out = out.join(F.broadcast(cells) if few else cells, "_cell", "left")
        # alpha = m_c . b with b = (-beta, 1): the cell mean of y minus its fitted explicit part.
        shift = F.col("_alpha")
        if d.absorb.slope:
            shift = shift + (F.col(d.absorb.slope) - F.col("_xbar")) * F.col("_gamma")
        if d.shared:
            out = out.join(_lookup(spark, "_s", shared_components(fit_), "_level_part"), "_s", "left")
            shift = F.when(F.col("_part") == F.col("_level_part"), shift)
        xb = xb + shift
    drop = [c for c in ["_s", "_t", "_bs", "_bt", "_cell", "_alpha", "_xbar", "_gamma", "_part", "_level_part"] if c in out.columns]
    return out.withColumn("_fit", xb).drop(*drop)


def design_projection(fit_: Fit, proj: np.ndarray) -> DataFrame:
    """Per tag value: ``sum over its rows of w * X~ (after absorption)`` projected by ``proj``.

    With ``proj = bread @ selector`` this is the coefficient vector obtained when a
    tag's indicator replaces the outcome (Frisch-Waugh-Lovell), for every tag at once.
    Returns the tag columns and ``p0..p{n-1}``.
    """
    d = fit_.design
    lay = _Layout(d, len(fit_.shared_levels), len(fit_.term_levels))
    kk = fit_.kept_index()
    n_a = proj.shape[1]

    vectors = np.zeros((lay.K, n_a))
    vectors[kk] = proj

    def run(batches):
        for pdf in batches:
            E, m, g, xbar = _row_values(pdf, lay, vectors) if len(pdf) else (np.zeros((0, n_a)),) * 3 + (np.zeros(0),)
            W = pdf["W"].to_numpy(float)
            psi = (E - m) * W[:, None] + _continuous(pdf, lay, "c") @ vectors[lay.off_c:]
            if lay.slope:
                psi -= (pdf["x1"].to_numpy(float) - W * xbar)[:, None] * g
            yield pdf[list(d.tags)].assign(**{f"p{j}": psi[:, j] for j in range(n_a)})

    schema = T.StructType([fit_.reduced.schema[c] for c in d.tags]
                          + [T.StructField(f"p{j}", T.DoubleType()) for j in range(n_a)])
    rows = _with_cells(fit_, vectors).mapInPandas(run, schema)
    return rows.groupBy(*d.tags).agg(*[F.sum(f"p{j}").alias(f"p{j}") for j in range(n_a)])
