"""Profiling and statistics: missingness, summaries, quantiles, outliers, histograms,
box plots, kernel densities and correlations.

Each statistic is one aggregate over the table (or over counts per distinct value), so a
column is scanned once and nothing is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.ordering import exact_quantiles


def select_numeric(df: DataFrame, types: Sequence[type] | None = None) -> DataFrame:
    """Keep the numeric columns (every NumericType unless ``types`` narrows the set)."""
    wanted = tuple(types) if types else (T.NumericType,)
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, wanted)])


def missing_fraction(df: DataFrame, cols: Sequence[str] | None = None, nan_is_missing: bool = False) -> DataFrame:
    """One row of ``<col>_missing = 1 - non-NULL count / row count`` (NULL for no rows)."""
    cols = list(cols or df.columns)
    n = F.count(F.lit(1))

    def present(c: str):
        if nan_is_missing and isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
            return F.count(F.when(~F.isnan(c), F.col(c)))
        return F.count(c)

    return df.agg(*[(F.lit(1.0) - F.try_divide(present(c), n)).alias(f"{c}_missing") for c in cols])


def _long_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, stddev, min, max per column as rows ``(summary, column, value)``."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).cast("double").alias(f"count|{c}"),
            F.avg(x).alias(f"mean|{c}"),
            F.stddev_samp(x).alias(f"stddev|{c}"),
            F.min(x).alias(f"min|{c}"),
            F.max(x).alias(f"max|{c}"),
        ]
    wide = df.agg(*aggs)
    pairs = [(name.split("|")[0], name.split("|")[1], name) for name in wide.columns]
    stack = ", ".join(f"'{s}', '{c}', `{n}`" for s, c, n in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (summary, column, value)")


def _long_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], labels: Sequence[str]) -> DataFrame:
    """Exact interpolated quantiles per column as rows ``(summary, column, value)``."""
    melted = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("_m")
    ).select("_m.column", "_m.v")
    q = exact_quantiles(melted, "v", probs, groups=["column"])
    label = F.element_at(
        F.create_map(*[x for p, lab in zip(probs, labels) for x in (F.lit(float(p)), F.lit(lab))]), F.col("p")
    )
    return q.select(label.alias("summary"), "column", F.col("quantile").alias("value"))


def _to_wide(long: DataFrame, cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per summary of ``order``, also where no column has a value for it."""
    wide = long.groupBy("summary").pivot("column", list(cols)).agg(F.first("value"))
    rows = long.sparkSession.createDataFrame(list(enumerate(order)), "place int, summary string")
    return rows.join(wide, "summary", "left").orderBy("place").select("summary", *[F.col(c).cast("double").alias(c) for c in cols])


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows count, mean, stddev (sample), min, max; one double column per input column."""
    return _to_wide(_long_stats(df, cols), cols, ["count", "mean", "stddev", "min", "max"])


def describe_percentiles(df: DataFrame, cols: Sequence[str], deciles: bool = False) -> DataFrame:
    """``describe`` plus exact quartiles ('25%', '50%', '75%') placed before 'max', or, with
    ``deciles``, only the 11 points '0%' ... '100%'. Nothing is rounded."""
    if deciles:
        probs = [i / 10 for i in range(11)]
        labels = [f"{i * 10}%" for i in range(11)]
        return _to_wide(_long_quantiles(df, cols, probs, labels), cols, labels)
    probs, labels = [0.25, 0.5, 0.75], ["25%", "50%", "75%"]
    long = _long_stats(df, cols).unionByName(_long_quantiles(df, cols, probs, labels))
    return _to_wide(long, cols, ["count", "mean", "stddev", "min", *labels, "max"])


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], relative_error: float = 0.05, groups: Sequence[str] = ()
) -> DataFrame:
    """Quantiles within a rank error of ``relative_error * n`` by a mergeable sketch:
    rows ``(*groups, column, p, value)``. Memory per group is bounded by the sketch size."""
    accuracy = max(1, int(math.ceil(10.0 / relative_error)))
    arr = F.array(*[F.lit(float(p)) for p in probs])
    aggs = [F.percentile_approx(F.col(c).cast("double"), arr, accuracy).alias(c) for c in cols]
    wide = df.groupBy(*groups).agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.arrays_zip(arr.alias("p"), F.col(c).alias("value")).alias("qs")) for c in cols]
    )
    return (
        wide.select(*groups, F.explode(entries).alias("_e"))
        .select(*groups, "_e.column", F.explode_outer("_e.qs").alias("_q"))
        .select(*groups, "column", F.col("_q.p").alias("p"), F.col("_q.value").alias("value"))
    )


def iqr_bounds(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, relative_error: float = 0.05
) -> DataFrame:
    """One row with ``<col>_lower`` and ``<col>_upper`` fences ``Q1 - k*IQR`` and ``Q3 + k*IQR``
    from approximate quartiles of every column, all in one aggregate."""
    accuracy = max(1, int(math.ceil(10.0 / relative_error)))
    qs = df.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75)), accuracy).alias(c)
            for c in cols
        ]
    )
    out = []
    for c in cols:
        q1, q3 = F.col(c)[0], F.col(c)[1]
        out += [(q1 - k * (q3 - q1)).alias(f"{c}_lower"), (q3 + k * (q3 - q1)).alias(f"{c}_upper")]
    return qs.select(*out)


def flag_outliers(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, relative_error: float = 0.05, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``<col>_o``: true strictly outside the fences, false inside, NULL for NULL.

    The fences are one scalar subquery (a single aggregate), not a join back by id.
    """
    bounds = iqr_bounds(df, cols, k, relative_error)
    fences = bounds.select(F.struct(*bounds.columns).alias("b")).scalar()
    base = [F.col(c) for c in (keep if keep is not None else df.columns)]
    flags = [
        ((F.col(c) < fences[f"{c}_lower"]) | (F.col(c) > fences[f"{c}_upper"])).alias(f"{c}_o") for c in cols
    ]
    return df.select(*base, *flags)


def outlier_rows(df: DataFrame, col: str, k: float = 1.5, relative_error: float = 0.05) -> DataFrame:
    """Rows whose ``col`` lies strictly outside its fences."""
    flagged = flag_outliers(df, [col], k, relative_error)
    return flagged.filter(F.col(f"{col}_o")).drop(f"{col}_o")


def histogram(df: DataFrame, col: str, edges: Sequence[float]) -> DataFrame:
    """Count and percent per bin. Bins are left-closed; the last is closed on both sides.

    Values outside the edges fall in no bin but stay in the denominator (all non-NULL
    values); empty bins are emitted with count 0.
    """
    edges = list(edges)
    nb = len(edges) - 1
    x = F.col(col)
    idx = None
    for i in range(nb):
        lo, hi = edges[i], edges[i + 1]
        cond = (x >= lo) & ((x <= hi) if i == nb - 1 else (x < hi))
        idx = F.when(cond, i) if idx is None else idx.when(cond, i)
    vals = df.where(x.isNotNull())
    n = vals.agg(F.count(F.lit(1))).scalar()
    counts = vals.select(idx.alias("bin")).where("bin IS NOT NULL").groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    bins = df.sparkSession.createDataFrame(
        [(i, float(edges[i]), float(edges[i + 1])) for i in range(nb)], "bin int, bin_start double, bin_end double"
    )
    joined = F.broadcast(bins).join(counts, "bin", "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return joined.select(
        "bin", "bin_start", "bin_end", cnt.alias("count"), F.try_divide(F.lit(100.0) * cnt, n).alias("percent")
    )


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: exact interpolated quartiles, whiskers at the furthest values within
    1.5 IQR of the box, and the count of values strictly outside the fences."""
    melted = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])).alias("_m")
    ).select("_m.column", "_m.v").where("v IS NOT NULL")
    q = exact_quantiles(melted, "v", [0.25, 0.5, 0.75], groups=["column"])
    quart = q.groupBy("column").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile")).toDF("column", "q1", "median", "q3")
    lower = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    upper = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    # one row per column: a bounded broadcast
    fenced = melted.join(F.broadcast(quart.select("column", lower.alias("lo"), upper.alias("hi"))), "column")
    whiskers = fenced.groupBy("column").agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("whisker_high"),
        F.count(F.when((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi")), 1)).alias("n_outliers"),
    )
    # a column without values keeps its row
    named = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return named.join(quart.join(whiskers, "column"), "column", "left").select(
        "column", "q1", "median", "q3", "whisker_low", "whisker_high", F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers")
    )


def density_profile(df: DataFrame, col: str, grid_points: int = 101, bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel density on an even grid from the minimum to the maximum.

    Default bandwidth is ``stddev * n^(-1/5)``. Values are first counted per distinct value,
    then each distinct value adds its weighted kernel to every grid point in a partial
    aggregate, so the shuffle carries at most ``grid_points`` rows per task.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where("v IS NOT NULL")
    stats = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    st = stats.select(F.struct("n", "s", "lo", "hi")).scalar()
    h = F.lit(float(bandwidth)) if bandwidth is not None else st["s"] * F.pow(st["n"].cast("double"), F.lit(-0.2))
    step = (st["hi"] - st["lo"]) / F.lit(float(grid_points - 1))
    counted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    per_point = counted.select(
        "v", "c", F.posexplode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("_i", "grid_index")
    ).drop("_i")
    x = st["lo"] + F.col("grid_index") * step
    z = F.try_divide(x - F.col("v"), h)
    contrib = per_point.select("grid_index", (F.col("c") * F.exp(-z * z / 2.0)).alias("k"))
    dens = contrib.groupBy("grid_index").agg(F.sum("k").alias("ksum"))
    norm = st["n"] * h * F.lit(math.sqrt(2.0 * math.pi))
    return dens.select(
        F.col("grid_index").cast("int"),
        (st["lo"] + F.col("grid_index") * step).alias("x"),
        F.try_divide(F.col("ksum"), norm).alias("density"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair as ``(col_a, col_b, corr)``.

    Rows with a NULL in any chosen column are dropped. corr is the sample covariance over
    the product of sample standard deviations, NULL for a constant column or fewer than
    two rows; the diagonal is exactly 1 where defined.
    """
    cols = list(cols)
    clean = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        aggs.append(F.stddev_samp(c).alias(f"sd|{c}"))
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            aggs.append(F.covar_samp(a, b).alias(f"cov|{a}|{b}"))
    wide = clean.agg(*aggs)
    entries = []
    for a in cols:
        for b in cols:
            sd_a, sd_b = F.col(f"sd|{a}"), F.col(f"sd|{b}")
            defined = (F.col("_n") >= 2) & (sd_a > 0) & (sd_b > 0)
            if a == b:
                val = F.when(defined, F.lit(1.0))
            else:
                cov = F.col(f"cov|{a}|{b}") if f"cov|{a}|{b}" in wide.columns else F.col(f"cov|{b}|{a}")
                val = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(cov, sd_a * sd_b))))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), val.alias("corr")))
    return wide.select(F.explode(F.array(*entries)).alias("_e")).select("_e.col_a", "_e.col_b", "_e.corr")
