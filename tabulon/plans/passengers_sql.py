"""Expected-result SQL (DuckDB dialect) for the passenger jobs, over tables named as in the folder.

Each constant states, in plain SQL, what the matching job in
:mod:`tabulon.plans.passengers` returns; the tests run both and compare.
DuckDB orders NaN above every number and treats NaNs as equal, like Spark,
but its ``max`` returns NaN, hence the ``FILTER`` on min and max.
"""

from __future__ import annotations

# Numeric passenger columns in schema order, with their SQL type names.
NUMERIC = [("PassengerId", "bigint"), ("Pclass", "int"), ("Age", "double"), ("SibSp", "int"), ("Parch", "int"), ("Fare", "double")]
# Every passenger column in schema order, with its SQL type name.
ALL_COLUMNS = [
    ("PassengerId", "bigint"),
    ("Pclass", "int"),
    ("Name", "string"),
    ("Sex", "string"),
    ("Age", "double"),
    ("SibSp", "int"),
    ("Parch", "int"),
    ("Ticket", "string"),
    ("Fare", "double"),
    ("Cabin", "string"),
    ("Embarked", "string"),
]
MEASURES = ["Pclass", "Age", "SibSp", "Parch", "Fare"]


def _values(table: str, cols: list[str], zero: bool, extra: str = "") -> str:
    """Long form ``(k, column_name, x)`` of the columns as doubles."""
    def cast(c: str) -> str:
        return f'coalesce(CAST("{c}" AS DOUBLE), 0.0)' if zero else f'CAST("{c}" AS DOUBLE)'

    return "\n  UNION ALL ".join(
        f"SELECT {k} AS k, '{c}' AS column_name, {cast(c)} AS x{extra} FROM {table}" for k, c in enumerate(cols)
    )


METRICS_SQL = """count(x)::BIGINT AS n,
  count_if(x <> 0)::BIGINT AS nonzeros,
  min(x) FILTER (WHERE NOT isnan(x)) AS min,
  avg(x) AS mean,
  max(x) FILTER (WHERE NOT isnan(x)) AS max,
  sum(abs(x)) AS norm_l1,
  sqrt(sum(x * x)) AS norm_l2,
  CASE WHEN count(x) = 1 THEN CASE WHEN isnan(sum(x)) THEN 'nan'::DOUBLE ELSE 0.0 END ELSE var_samp(x) END AS variance"""


def _summary(table: str, cols: list[str], zero: bool) -> str:
    return f"""WITH v AS (
  {_values(table, cols, zero)}
)
SELECT column_name,
  {METRICS_SQL}
FROM v GROUP BY k, column_name ORDER BY k"""


NUMERIC_SUMMARY_PASSENGERS = _summary("passengers", [c for c, _ in NUMERIC], True)
NUMERIC_SUMMARY_PASSENGERS_SKIP = _summary("passengers", [c for c, _ in NUMERIC], False)


def _one_metric(metric: str) -> str:
    return f"SELECT column_name, {metric} FROM ({NUMERIC_SUMMARY_PASSENGERS})"


COLUMN_NONZEROS_PASSENGERS = _one_metric("nonzeros")
COLUMN_MIN_PASSENGERS = _one_metric("min")
COLUMN_MEAN_PASSENGERS = _one_metric("mean")
COLUMN_MAX_PASSENGERS = _one_metric("max")
COLUMN_NORM_L1_PASSENGERS = _one_metric("norm_l1")
COLUMN_NORM_L2_PASSENGERS = _one_metric("norm_l2")
COLUMN_VARIANCE_PASSENGERS = _one_metric("variance")

NUMERIC_SUMMARY_BY_CLASS = f"""WITH v AS (
  {_values("passengers", ["Age", "SibSp", "Parch", "Fare"], True, ', Pclass')}
)
SELECT Pclass, column_name,
  {METRICS_SQL}
FROM v GROUP BY Pclass, k, column_name"""


def _by_sex(level: str, value: str) -> str:
    values = _values("passengers", [c for c, _ in NUMERIC], True, f", {value} AS value, lower(trim(Sex, ' ')) AS sex_group")
    return f"""SELECT '{level}' AS level, value, column_name, sex_group AS sex,
  {METRICS_SQL}
FROM ({values}) GROUP BY value, sex_group, k, column_name"""


NUMERIC_SUMMARY_BY_SEX = _by_sex("group", "lower(trim(Sex, ' '))") + "\nUNION ALL " + _by_sex("spelling", "Sex")


def _nulls(table: str, cols: list[tuple[str, str]]) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT {k} AS ordinal, '{c}' AS column_name, '{t}' AS data_type, count(*)::BIGINT AS total_count, "
        f'count_if("{c}" IS NULL)::BIGINT AS null_count FROM {table}'
        for k, (c, t) in enumerate(cols)
    )


NULL_PROFILE_PASSENGERS = f"""SELECT column_name, total_count, null_count,
  CASE WHEN total_count = 0 THEN NULL ELSE null_count / total_count END AS null_fraction
FROM ({_nulls("passengers", ALL_COLUMNS)}) WHERE null_count > 0"""


def _profile(table: str, cols: list[tuple[str, str]], numeric: list[str], zero: bool) -> str:
    return f"""WITH nc AS (
  {_nulls(table, cols)}
), s AS (
{_summary(table, numeric, zero)}
)
SELECT nc.ordinal, nc.column_name, nc.data_type, nc.total_count, nc.null_count,
  CASE WHEN nc.total_count = 0 THEN NULL ELSE nc.null_count / nc.total_count END AS null_fraction,
  s.n, s.nonzeros, s.min, s.mean, s.max, s.norm_l1, s.norm_l2, s.variance
FROM nc LEFT JOIN s ON nc.column_name = s.column_name ORDER BY nc.ordinal"""


PROFILE_PASSENGERS = _profile("passengers", ALL_COLUMNS, [c for c, _ in NUMERIC], True)
PROFILE_PASSENGERS_SKIP = _profile("passengers", ALL_COLUMNS, [c for c, _ in NUMERIC], False)
PROFILE_OUTCOMES = _profile("outcomes", [("PassengerId", "bigint"), ("Survived", "int")], ["PassengerId", "Survived"], True)

ROW_COUNT_PASSENGERS = "SELECT count(*)::BIGINT AS total_count FROM passengers"

SELECT_NUMERIC_PASSENGERS = "SELECT PassengerId, Pclass, Age, SibSp, Parch, Fare FROM passengers"

NUMERIC_TO_DOUBLE_PASSENGERS = "SELECT " + ", ".join(
    f'coalesce(CAST("{c}" AS DOUBLE), 0.0) AS "{c}"' for c, _ in NUMERIC
) + " FROM passengers"

ASSEMBLE_PASSENGER_FEATURES = (
    "SELECT *, [" + ", ".join(f'coalesce(CAST("{c}" AS DOUBLE), 0.0)' for c, _ in NUMERIC) + "] AS features FROM passengers"
)

NULL_AGE_PASSENGERS = "SELECT * FROM passengers WHERE Age IS NULL"

CATEGORY_COUNTS_PASSENGERS = """SELECT 'Sex' AS column_name, Sex AS value, count(*)::BIGINT AS count FROM passengers GROUP BY Sex
UNION ALL
SELECT 'Embarked', Embarked, count(*)::BIGINT FROM passengers GROUP BY Embarked"""

DUPLICATE_PASSENGER_IDS = """WITH versions AS (
  SELECT PassengerId, count(*) AS copies FROM passengers GROUP BY ALL_COLUMNS_PLACEHOLDER
)
SELECT PassengerId, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS versions
FROM versions GROUP BY PassengerId HAVING sum(copies) >= 2""".replace(
    "ALL_COLUMNS_PLACEHOLDER", ", ".join(f'"{c}"' for c, _ in ALL_COLUMNS)
)

OUTCOME_CONFLICTS = """SELECT PassengerId, count(*)::BIGINT AS row_count FROM outcomes
GROUP BY PassengerId HAVING min(Survived) <> max(Survived)"""

ORPHAN_OUTCOMES = """SELECT PassengerId, count(*)::BIGINT AS row_count FROM outcomes
WHERE PassengerId NOT IN (SELECT PassengerId FROM passengers) GROUP BY PassengerId"""

PASSENGERS_WITHOUT_OUTCOME = """SELECT PassengerId, count(*)::BIGINT AS row_count FROM passengers
WHERE PassengerId NOT IN (SELECT PassengerId FROM outcomes) GROUP BY PassengerId"""

CLEAR_OUTCOMES = """SELECT PassengerId, min(Survived) AS Survived FROM outcomes
GROUP BY PassengerId HAVING min(Survived) = max(Survived)"""

LABELED_ROWS = f"SELECT p.*, c.Survived FROM passengers p JOIN ({CLEAR_OUTCOMES}) c USING (PassengerId)"

LABELED_PASSENGER_FEATURES = f"""SELECT PassengerId, CAST(Survived AS DOUBLE) AS label,
  [{", ".join(f'coalesce(CAST("{m}" AS DOUBLE), 0.0)' for m in MEASURES)}] AS features
FROM ({LABELED_ROWS})"""

GENDER_BASELINE_PREDICTIONS = """SELECT PassengerId, max(CASE WHEN lower(trim(Sex, ' ')) = 'female' THEN 1 ELSE 0 END)::INT AS Survived
FROM passengers GROUP BY PassengerId"""

GENDER_BASELINE_ACCURACY = f"""SELECT count(*)::BIGINT AS scored,
  coalesce(sum(CASE WHEN p.Survived = c.Survived THEN 1 ELSE 0 END), 0)::BIGINT AS correct,
  CASE WHEN count(*) = 0 THEN NULL ELSE sum(CASE WHEN p.Survived = c.Survived THEN 1 ELSE 0 END) / count(*) END AS accuracy
FROM ({GENDER_BASELINE_PREDICTIONS}) p JOIN ({CLEAR_OUTCOMES}) c USING (PassengerId)"""

SURVIVAL_RATE_BY_CATEGORY = f"""WITH l AS ({LABELED_ROWS})
SELECT column_name, value, count(*)::BIGINT AS rows, sum(Survived)::BIGINT AS survived,
  sum(Survived) / count(*) AS rate
FROM (
  SELECT 'Sex' AS column_name, Sex AS value, Survived FROM l
  UNION ALL SELECT 'Pclass', CAST(Pclass AS VARCHAR), Survived FROM l
  UNION ALL SELECT 'Embarked', Embarked, Survived FROM l
) GROUP BY column_name, value"""


def _pearson_long(long_sql: str, names: list[str] | None) -> str:
    """Pearson matrix from a long table ``(rid, i, x)``: ``i, j[, feature_i, feature_j], pearson``."""
    label = ""
    if names is not None:
        arr = "[" + ", ".join(f"'{n}'" for n in names) + "]"
        label = f", {arr}[a.i + 1] AS feature_i, {arr}[b.i + 1] AS feature_j"
    return f"""WITH long AS ({long_sql}),
v AS (SELECT i, var_samp(x) AS var FROM long GROUP BY i),
pairs AS (
  SELECT a.i AS i, b.i AS j{label}, covar_samp(a.x, b.x) AS cov, count(*) AS rows
  FROM long a JOIN long b ON a.rid = b.rid GROUP BY ALL
)
SELECT pairs.i::INT AS i, pairs.j::INT AS j{', feature_i, feature_j' if names is not None else ''},
  CASE WHEN pairs.i = pairs.j THEN 1.0
       WHEN va.var <= 1e-12 OR vb.var <= 1e-12 THEN 'nan'::DOUBLE
       ELSE cov / (sqrt(va.var) * sqrt(vb.var)) END AS pearson
FROM pairs JOIN v va ON va.i = pairs.i JOIN v vb ON vb.i = pairs.j"""


def _ranked(long_sql: str) -> str:
    """Average ranks per feature, ties sharing the mean of their positions."""
    return f"""SELECT rid, i, CAST(rank() OVER (PARTITION BY i ORDER BY x) AS DOUBLE)
  + (count(*) OVER (PARTITION BY i, x) - 1) / 2.0 AS x FROM ({long_sql})"""


_PASSENGER_LONG = (
    "SELECT rid, unnest(range(5)) AS i, unnest(["
    + ", ".join(f'coalesce(CAST("{m}" AS DOUBLE), 0.0)' for m in MEASURES)
    + "]) AS x FROM (SELECT row_number() OVER () AS rid, * FROM passengers)"
)

PEARSON_PASSENGER_COLUMNS = _pearson_long(_PASSENGER_LONG, MEASURES)
SPEARMAN_PASSENGER_COLUMNS = _pearson_long(_ranked(_PASSENGER_LONG), MEASURES).replace("AS pearson", "AS spearman")
CORRELATION_MATRICES_PASSENGERS = f"""SELECT p.i, p.j, p.feature_i, p.feature_j, p.pearson, s.spearman
FROM ({PEARSON_PASSENGER_COLUMNS}) p JOIN ({SPEARMAN_PASSENGER_COLUMNS}) s USING (i, j)"""

LABEL_CORRELATION_PASSENGERS = f"""SELECT (j - 1)::INT AS feature_index, feature_j AS feature, pearson FROM (
{_pearson_long(
    "SELECT rid, unnest(range(6)) AS i, unnest([CAST(Survived AS DOUBLE), "
    + ", ".join(f'coalesce(CAST("{m}" AS DOUBLE), 0.0)' for m in MEASURES)
    + f"]) AS x FROM (SELECT row_number() OVER () AS rid, * FROM ({LABELED_ROWS}))",
    ["Survived", *MEASURES],
)}) WHERE i = 0 AND j > 0"""


def chi_square_sql(long_sql: str, names: list[str] | None = None) -> str:
    """Chi-square test from a long table ``(f, v, label)``; p from the gamma series.

    ``p = 1 - P(k/2, x/2)`` with the lower regularized gamma function summed
    as ``exp((a + j) ln(x/2) - x/2 - lgamma(a + j + 1))`` over 20,000 terms.
    """
    feature = ""
    if names is not None:
        arr = "[" + ", ".join(f"'{n}'" for n in names) + "]"
        feature = f", {arr}[s.f + 1] AS feature"
    return f"""WITH long AS ({long_sql}),
cells AS (SELECT f, v, label, count(*)::DOUBLE AS o FROM long GROUP BY f, v, label),
r AS (SELECT f, v, sum(o) AS r FROM cells GROUP BY f, v),
c AS (SELECT f, label, sum(o) AS c FROM cells GROUP BY f, label),
n AS (SELECT f, sum(o) AS n FROM cells GROUP BY f),
k AS (SELECT f, (SELECT count(*) FROM r WHERE r.f = n.f) AS cats, (SELECT count(*) FROM c WHERE c.f = n.f) AS classes FROM n),
e AS (
  SELECT cells.f, sum((o - r.r * c.c / n.n) ^ 2 / (r.r * c.c / n.n)) AS s1, sum(r.r * c.c / n.n) AS se, any_value(n.n) AS n
  FROM cells JOIN r ON r.f = cells.f AND r.v IS NOT DISTINCT FROM cells.v
  JOIN c ON c.f = cells.f AND c.label IS NOT DISTINCT FROM cells.label
  JOIN n ON n.f = cells.f GROUP BY cells.f
),
s AS (
  SELECT e.f, ((k.cats - 1) * (k.classes - 1))::INT AS dof,
    CASE WHEN (k.cats - 1) * (k.classes - 1) = 0 THEN 0.0 ELSE greatest(e.s1 + e.n - e.se, 0.0) END AS stat
  FROM e JOIN k ON k.f = e.f
)
SELECT s.f::INT AS feature_index{feature}, s.stat AS statistic, s.dof AS degrees_of_freedom,
  CASE WHEN s.dof = 0 THEN 1.0
       WHEN s.stat = 0 THEN 1.0
       ELSE greatest(0.0, 1 - (SELECT sum(exp((s.dof / 2.0 + t.j) * ln(s.stat / 2) - s.stat / 2 - lgamma(s.dof / 2.0 + t.j + 1)))
                               FROM range(0, 20000) t(j))) END AS p_value
FROM s"""


CHI_SQUARE_PASSENGER_COLUMNS = chi_square_sql(
    "SELECT unnest(range(3)) AS f, unnest([CAST(Pclass AS DOUBLE), CAST(SibSp AS DOUBLE), CAST(Parch AS DOUBLE)]) AS v, "
    f"Survived AS label FROM ({LABELED_ROWS})",
    ["Pclass", "SibSp", "Parch"],
)

CHI_SQUARE_PASSENGER_CATEGORIES = chi_square_sql(
    f"SELECT 0 AS f, Sex AS v, Survived AS label FROM ({LABELED_ROWS}) "
    f"UNION ALL SELECT 1, Embarked, Survived FROM ({LABELED_ROWS})",
    ["Sex", "Embarked"],
)
