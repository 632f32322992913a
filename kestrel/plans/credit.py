"""Jobs over loan applications (``credit``): profiling, cleaning, reshaping, threshold
metrics of a default score, sigmoid calibration and a calibrated boosted-tree classifier.

The table is dirty by design: NULLs in every feature, impossible ages, occupations in
mixed case with padding. Profiles report values as stored; only the jobs that compare
occupations normalise them (trim and lower-case).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.ml.calibrate import calibrate_sigmoid, fit_boosted_trees, positive_score, predict_probability
from kestrel.ml.features import assemble_features, split_bucket
from kestrel.ml.metrics import (
    apply_threshold,
    best_threshold,
    binary_report,
    classification_report,
    confusion_matrix,
    threshold_sweep,
    thresholds_grid,
)
from kestrel.operators.cleaning import fill_null, replace_values
from kestrel.operators.ordering import value_positions
from kestrel.operators.profiling import (
    box_stats,
    density_profile,
    describe_percentiles,
    flag_outliers,
    histogram,
    missing_fraction,
)
from kestrel.operators.reshape import count_unique, crosstab, frequency_table
from kestrel.runtime import pinned
from kestrel.sources.tables import read_table

NUMERIC = ["account_balance", "dependents", "age_years", "credit_amount"]
ALL_COLUMNS = [
    "applicant_id", "account_balance", "dependents", "age_years", "credit_amount", "age_class", "occupation", "defaulted",
]
# Occupation names (after trimming and lower-casing) and their integer codes.
OCCUPATION_CODES = {"unskilled": 0, "skilled": 1, "management": 2, "self-employed": 3, "unemployed": 4}


def _credit(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "credit")


def _occupation_key():
    return F.lower(F.trim(F.col("occupation")))


def credit_missing_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of NULLs in every column (only NULL counts as missing)."""
    return missing_fraction(_credit(spark, root), ALL_COLUMNS)


CREDIT_MISSING_SHARE_SQL = "SELECT " + ", ".join(
    f"1 - count({c}) / count(*) AS {c}_missing" for c in ALL_COLUMNS
) + " FROM credit"


def credit_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-NULL values per column, strings compared exactly."""
    out = count_unique(_credit(spark, root), ALL_COLUMNS)
    return out.select(*[F.col(c).cast("bigint") for c in ALL_COLUMNS])


CREDIT_DISTINCT_COUNTS_SQL = "SELECT " + ", ".join(
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS {c}" for c in ALL_COLUMNS
) + " FROM credit"


def credit_frequency_table(spark: SparkSession, root: str) -> DataFrame:
    """Per age class: count, mean, min, max of credit amount and percent of all counted."""
    out = frequency_table(_credit(spark, root), "age_class", "credit_amount", prefix="credit")
    return out.select(
        "age_class", F.col("credit_num").cast("bigint"), "credit_avg", "credit_min", "credit_max", "percent"
    )


CREDIT_FREQUENCY_TABLE_SQL = """
WITH g AS (SELECT age_class, count(credit_amount) AS credit_num, avg(credit_amount) AS credit_avg,
                  min(credit_amount) AS credit_min, max(credit_amount) AS credit_max
           FROM credit GROUP BY age_class)
SELECT age_class, CAST(credit_num AS BIGINT) AS credit_num, credit_avg, credit_min, credit_max,
       100.0 * credit_num / (SELECT sum(credit_num) FROM g) AS percent
FROM g
"""


def age_class_occupation_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Applicants by age class and (normalised) occupation; zero for empty cells."""
    df = _credit(spark, root).select("age_class", _occupation_key().alias("occupation")).where(
        F.col("occupation").isNotNull()
    )
    values = list(OCCUPATION_CODES)
    out = crosstab(df, "age_class", "occupation", values, names=[v.replace("-", "_") for v in values])
    return out.select("age_class_occupation", *[F.col(v.replace("-", "_")).cast("bigint") for v in values])


AGE_CLASS_OCCUPATION_CROSSTAB_SQL = """
WITH c AS (SELECT coalesce(age_class, 'null') AS k, lower(trim(occupation)) AS o FROM credit WHERE occupation IS NOT NULL)
SELECT k AS age_class_occupation,
       CAST(count(*) FILTER (WHERE o = 'unskilled') AS BIGINT) AS unskilled,
       CAST(count(*) FILTER (WHERE o = 'skilled') AS BIGINT) AS skilled,
       CAST(count(*) FILTER (WHERE o = 'management') AS BIGINT) AS management,
       CAST(count(*) FILTER (WHERE o = 'self-employed') AS BIGINT) AS self_employed,
       CAST(count(*) FILTER (WHERE o = 'unemployed') AS BIGINT) AS unemployed
FROM c GROUP BY k
"""


def age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Applicant age in 5-year bins from 0 to 95 (last bin closed), counts and percents."""
    h = histogram(_credit(spark, root), "age_years", list(range(0, 100, 5)))
    return h.select(
        F.col("bin_start").cast("int"), F.col("bin_end").cast("int"), F.col("count").cast("bigint"), "percent"
    )


AGE_HISTOGRAM_SQL = """
WITH b AS (SELECT i * 5 AS bin_start, i * 5 + 5 AS bin_end FROM range(19) t(i)),
v AS (SELECT age_years AS a FROM credit WHERE age_years IS NOT NULL)
SELECT CAST(b.bin_start AS INTEGER) AS bin_start, CAST(b.bin_end AS INTEGER) AS bin_end,
       CAST(count(v.a) AS BIGINT) AS count,
       100.0 * count(v.a) / (SELECT count(*) FROM v) AS percent
FROM b LEFT JOIN v ON v.a >= b.bin_start AND (v.a < b.bin_end OR (b.bin_end = 95 AND v.a = 95))
GROUP BY b.bin_start, b.bin_end
"""


def credit_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts for credit amount and account balance."""
    return box_stats(_credit(spark, root), ["credit_amount", "account_balance"])


CREDIT_BOX_STATS_SQL = """
WITH v AS (SELECT 'credit_amount' AS col, credit_amount AS x FROM credit WHERE credit_amount IS NOT NULL
           UNION ALL SELECT 'account_balance', account_balance FROM credit WHERE account_balance IS NOT NULL),
q AS (SELECT col, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY col)
SELECT q.col AS "column", q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM v JOIN q ON v.col = q.col GROUP BY q.col, q.q1, q.median, q.q3
"""


def credit_amount_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of credit amount on 101 even grid points."""
    return density_profile(_credit(spark, root), "credit_amount", grid_points=101)


CREDIT_AMOUNT_DENSITY_SQL = """
WITH v AS (SELECT credit_amount AS x FROM credit WHERE credit_amount IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT i AS grid_index, lo + i * (hi - lo) / 100.0 AS gx, sd * pow(n, -0.2) AS h, n FROM s, range(101) t(i))
SELECT CAST(grid_index AS INTEGER) AS grid_index, gx AS x,
       sum(exp(-((gx - v.x) / h) * ((gx - v.x) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY grid_index, gx, h, n
"""


def credit_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Exact deciles 0% to 100% of the numeric columns (linear interpolation)."""
    return describe_percentiles(_credit(spark, root), NUMERIC, deciles=True)


CREDIT_DECILES_SQL = " UNION ALL ".join(
    f"SELECT '{i * 10}%' AS summary, "
    + ", ".join(f"CAST(quantile_cont({c}, {i / 10}) AS DOUBLE) AS {c}" for c in NUMERIC)
    + " FROM credit"
    for i in range(11)
)


def credit_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, stddev, min, quartiles and max of the numeric columns."""
    return describe_percentiles(_credit(spark, root), NUMERIC, deciles=False)


CREDIT_PROFILE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS summary, " + ", ".join(f"CAST({expr.format(c=c)} AS DOUBLE) AS {c}" for c in NUMERIC) + " FROM credit"
    for label, expr in [
        ("count", "count({c})"),
        ("mean", "avg({c})"),
        ("stddev", "stddev_samp({c})"),
        ("min", "min({c})"),
        ("25%", "quantile_cont({c}, 0.25)"),
        ("50%", "quantile_cont({c}, 0.5)"),
        ("75%", "quantile_cont({c}, 0.75)"),
        ("max", "max({c})"),
    ]
)


def credit_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flags for balance, amount and age strictly outside approximate interquartile fences."""
    cols = ["account_balance", "credit_amount", "age_years"]
    return flag_outliers(_credit(spark, root), cols, k=1.5, relative_error=0.05, keep=["applicant_id"])


def credit_fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """NULL numbers become 0 and NULL categories 'unknown'; present values are unchanged."""
    filled = fill_null(
        _credit(spark, root),
        {"account_balance": 0.0, "dependents": 0, "age_years": 0, "credit_amount": 0.0, "age_class": "unknown", "occupation": "unknown"},
    )
    return filled.select(*ALL_COLUMNS)


CREDIT_FILL_MISSING_SQL = """
SELECT applicant_id, coalesce(account_balance, 0) AS account_balance, coalesce(dependents, 0) AS dependents,
       coalesce(age_years, 0) AS age_years, coalesce(credit_amount, 0) AS credit_amount,
       coalesce(age_class, 'unknown') AS age_class, coalesce(occupation, 'unknown') AS occupation, defaulted
FROM credit
"""


def occupation_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer code per occupation (case and padding ignored); NULL for anything else."""
    df = _credit(spark, root).select("applicant_id", "occupation", _occupation_key().alias("occupation_code"))
    coded = replace_values(df, OCCUPATION_CODES, subset=["occupation_code"])
    return coded.select("applicant_id", "occupation", F.col("occupation_code").cast("int"))


OCCUPATION_CODES_SQL = """
SELECT applicant_id, occupation,
       CAST(CASE lower(trim(occupation)) WHEN 'unskilled' THEN 0 WHEN 'skilled' THEN 1 WHEN 'management' THEN 2
            WHEN 'self-employed' THEN 3 WHEN 'unemployed' THEN 4 END AS INTEGER) AS occupation_code
FROM credit
"""


# --- a stand-in default score: larger loans are riskier ------------------------------------

def _scored(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a non-negative credit amount and score ``amount / (amount + 5000)``."""
    df = _credit(spark, root).where(F.col("credit_amount").isNotNull() & (F.col("credit_amount") >= 0))
    return df.select(
        "applicant_id",
        F.col("defaulted").alias("label"),
        (F.col("credit_amount") / (F.col("credit_amount") + F.lit(5000.0))).alias("score"),
    )


SCORED_SQL = """
scored AS (SELECT applicant_id, defaulted AS label, credit_amount / (credit_amount + 5000.0) AS score
           FROM credit WHERE credit_amount IS NOT NULL AND credit_amount >= 0)
"""


def default_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and metrics of the default score at thresholds 0, 0.05, ..., 1."""
    return threshold_sweep(_scored(spark, root), "score", "label", thresholds_grid(20))


DEFAULT_THRESHOLD_SWEEP_SQL = "WITH " + SCORED_SQL + """,
t AS (SELECT i / 20 AS threshold FROM range(21) r(i)),
c AS (SELECT threshold,
             count(*) FILTER (WHERE score > threshold AND label = 1) AS tp,
             count(*) FILTER (WHERE score > threshold AND label <> 1) AS fp,
             count(*) FILTER (WHERE NOT score > threshold AND label <> 1) AS tn,
             count(*) FILTER (WHERE NOT score > threshold AND label = 1) AS fn
      FROM t, scored GROUP BY threshold),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p, coalesce(tp / nullif(tp + fn, 0), 0) AS r FROM c)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
       (tp + tn) / (tp + fp + tn + fn) AS accuracy, p AS precision, r AS recall,
       CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1
FROM m
"""


def default_best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The threshold with the best accuracy (lowest on ties) and the majority-class share."""
    scored = _scored(spark, root)
    best = best_threshold(threshold_sweep(scored, "score", "label", thresholds_grid(20)), "accuracy")
    majority = scored.agg(
        F.greatest(F.avg((F.col("label") == 1).cast("double")), F.avg((F.col("label") != 1).cast("double")))
    ).scalar()
    return best.select("threshold", "accuracy", majority.alias("majority_share"))


DEFAULT_BEST_THRESHOLD_SQL = "WITH " + SCORED_SQL + """,
t AS (SELECT i / 20 AS threshold FROM range(21) r(i)),
a AS (SELECT threshold, avg(CASE WHEN (score > threshold) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM t, scored GROUP BY threshold)
SELECT threshold, accuracy,
       (SELECT greatest(avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END), avg(CASE WHEN label <> 1 THEN 1.0 ELSE 0.0 END)) FROM scored) AS majority_share
FROM a ORDER BY accuracy DESC, threshold ASC LIMIT 1
"""


def default_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix of the default score at threshold 0.5, zero cells included."""
    scored = _scored(spark, root).withColumn("prediction", apply_threshold("score", 0.5))
    return confusion_matrix(scored, "label", "prediction")


DEFAULT_CONFUSION_MATRIX_SQL = "WITH " + SCORED_SQL + """,
g AS (SELECT l AS label, p AS prediction FROM (VALUES (0), (1)) a(l), (VALUES (0), (1)) b(p))
SELECT CAST(g.label AS INTEGER) AS label, CAST(g.prediction AS INTEGER) AS prediction,
       CAST(count(s.label) AS BIGINT) AS count
FROM g LEFT JOIN scored s ON s.label = g.label AND (CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END) = g.prediction
GROUP BY g.label, g.prediction
"""


def default_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1, support at threshold 0.5, with accuracy and averages."""
    scored = _scored(spark, root).withColumn("prediction", apply_threshold("score", 0.5))
    return classification_report(scored, "label", "prediction")


DEFAULT_CLASSIFICATION_REPORT_SQL = "WITH " + SCORED_SQL + """,
c AS (SELECT count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE NOT score > 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE NOT score > 0.5 AND label = 1) AS fn
      FROM scored),
m AS (SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             tn + fp AS s0, tp + fn AS s1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
             CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_ FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn) / (s0 + s1), CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (f0 * s0 + f1_ * s1) / (s0 + s1), CAST(s0 + s1 AS BIGINT) FROM f
"""


def platt_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Sigmoid coefficients turning the default score into a calibrated probability."""
    scored = _scored(spark, root)
    slope, intercept = calibrate_sigmoid(scored, "score", "label")
    return scored.agg(
        F.lit(slope).alias("slope"),
        F.lit(intercept).alias("intercept"),
        F.count(F.when(F.col("label") == 1, 1)).cast("bigint").alias("n_pos"),
        F.count(F.when(F.col("label") != 1, 1)).cast("bigint").alias("n_neg"),
        F.avg(predict_probability("score", slope, intercept)).alias("mean_probability"),
    )


def calibrated_default_classifier(spark: SparkSession, root: str, iterations: int = 100) -> DataFrame:
    """Boosted trees on train rows, sigmoid calibration and an accuracy-tuned threshold on
    held-out calibration rows, and a per-class report on test rows.

    Split by md5 bucket of ``'42:' || applicant_id`` modulo 10,000: below 6,000 train,
    6,000 to 7,999 calibration, the rest test. NULL features are imputed as 0.
    """
    df = _credit(spark, root)
    feats = assemble_features(df, NUMERIC, out="features", fill=0.0).select(
        "applicant_id", F.col("defaulted").alias("label"), "features", split_bucket("applicant_id", 42).alias("bucket")
    )
    role = F.when(F.col("bucket") < 6000, "train").when(F.col("bucket") < 8000, "calibration").otherwise("test")
    feats = feats.withColumn("role", role)
    model = fit_boosted_trees(feats.where(F.col("role") == "train"), "features", "label", iterations=iterations, seed=42)
    scored = positive_score(model, feats.where(F.col("role") != "train"), out="score")
    calib = scored.where(F.col("role") == "calibration")
    slope, intercept = calibrate_sigmoid(calib, "score", "label")
    scored = scored.withColumn("probability", predict_probability("score", slope, intercept))
    sweep = threshold_sweep(scored.where(F.col("role") == "calibration"), "probability", "label", thresholds_grid(20))
    threshold = best_threshold(sweep, "accuracy").select("threshold").scalar()
    test = scored.where(F.col("role") == "test").withColumn("prediction", apply_threshold("probability", threshold))
    report = binary_report(test, "label", "prediction")
    return report.select(
        "label", "precision", "recall", "f1", "support", threshold.alias("threshold"), "accuracy"
    )


def default_rate_by_age_class(spark: SparkSession, root: str) -> DataFrame:
    """Per age class as stored (NULL is its own group): applicants, defaults and the
    default rate, for a first look at how risk varies with age."""
    df = _credit(spark, root)
    return df.groupBy("age_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("applicants"),
        F.count(F.when(F.col("defaulted") == 1, 1)).cast("bigint").alias("defaults"),
        F.avg((F.col("defaulted") == 1).cast("double")).alias("default_rate"),
    )


DEFAULT_RATE_BY_AGE_CLASS_SQL = """
SELECT age_class, CAST(count(*) AS BIGINT) AS applicants, CAST(count(*) FILTER (WHERE defaulted = 1) AS BIGINT) AS defaults,
       avg(CASE WHEN defaulted = 1 THEN 1.0 ELSE 0.0 END) AS default_rate
FROM credit GROUP BY age_class
"""


def default_prediction_sets(spark: SparkSession, root: str, coverage_percent: int = 90, iterations: int = 20) -> DataFrame:
    """Which outcomes stay plausible per applicant, if each is to be covered ``coverage_percent`` of the time.

    Trees are fitted on train rows. The misfit of an outcome is one minus its predicted
    probability; an outcome is plausible up to the misfit that covers the wanted share of
    the calibration rows that had it (1 if these are too few). Roles are split as in
    ``calibrated_default_classifier``.
    """
    bucket = split_bucket("applicant_id", 42)
    role = F.when(bucket < 6000, "train").when(bucket < 8000, "calibration").otherwise("test")
    feats = assemble_features(_credit(spark, root), NUMERIC, out="features", fill=0.0)
    feats = feats.select("applicant_id", F.col("defaulted").alias("label"), "features", role.alias("role"))
    model = fit_boosted_trees(feats.where("role = 'train'"), "features", "label", iterations=iterations)
    scored = positive_score(model, feats.where("role <> 'train'"), out="p").select("applicant_id", "label", "role", "p")
    scored = pinned(scored, "scored-applicants")

    misfit = F.when(F.col("label") == 1, 1 - F.col("p")).otherwise(F.col("p"))
    ranked = value_positions(scored.where("role = 'calibration'").withColumn("misfit", misfit), "misfit", ["label"])
    k = F.ceil((F.col("n") + 1) * coverage_percent / 100)
    reached = ranked.where((F.col("before") < k) & (k <= F.col("before") + F.col("cnt")))
    limit = [F.coalesce(reached.where(F.col("label") == c).agg(F.max("misfit")).scalar(), F.lit(1.0)) for c in (0, 1)]
    return scored.select("applicant_id", "role", "p", limit[0].alias("limit_0"), limit[1].alias("limit_1")).select(
        "*", (F.col("p") <= F.col("limit_0")).alias("may_repay"), (1 - F.col("p") <= F.col("limit_1")).alias("may_default")
    )
