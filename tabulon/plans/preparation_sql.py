"""Expected-result SQL (DuckDB dialect) for the jobs of :mod:`tabulon.plans.preparation`."""

from __future__ import annotations

IMPUTE_PASSENGERS = """WITH p AS (
  SELECT *, lower(trim(Sex, ' ')) AS s, CASE WHEN NOT isnan(Age) THEN Age END AS a, CASE WHEN NOT isnan(Fare) THEN Fare END AS f FROM passengers
)
SELECT PassengerId, Pclass, Name, Sex,
  coalesce(a, median(a) OVER (PARTITION BY Pclass, s), (SELECT median(a) FROM p)) AS Age,
  SibSp, Parch, Ticket,
  coalesce(f, median(f) OVER (PARTITION BY Pclass), (SELECT median(f) FROM p)) AS Fare,
  Cabin,
  coalesce(Embarked, (SELECT Embarked FROM p WHERE Embarked IS NOT NULL GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1)) AS Embarked
FROM p"""

TICKET_GROUP_SURVIVAL = """WITH pairs AS (SELECT DISTINCT PassengerId, Ticket FROM passengers),
clear AS (SELECT PassengerId, min(Survived) AS Survived FROM outcomes GROUP BY PassengerId HAVING min(Survived) = max(Survived)),
counted AS (
  SELECT a.PassengerId, a.Ticket, count(b.PassengerId)::BIGINT AS companions,
    count(c.Survived)::BIGINT AS labeled_companions, coalesce(sum(c.Survived), 0)::BIGINT AS survived_companions
  FROM pairs a
  LEFT JOIN pairs b ON a.Ticket = b.Ticket AND b.PassengerId IS DISTINCT FROM a.PassengerId
  LEFT JOIN clear c ON b.PassengerId = c.PassengerId
  GROUP BY a.PassengerId, a.Ticket
)
SELECT *, survived_companions / nullif(labeled_companions, 0) AS survival_share FROM counted"""

OUTLYING_PASSENGER_VALUES = """
WITH vals AS (
    SELECT PassengerId, Pclass, 'Age' AS column_name, Age AS value FROM passengers WHERE Age IS NOT NULL AND NOT isnan(Age)
    UNION ALL SELECT PassengerId, Pclass, 'Fare', Fare FROM passengers WHERE Fare IS NOT NULL AND NOT isnan(Fare)),
shares AS (SELECT Pclass, column_name, value, cume_dist() OVER (PARTITION BY Pclass, column_name ORDER BY value) AS share FROM vals),
quartiles AS (SELECT Pclass, column_name, min(value) FILTER (share >= 0.25) AS q1, min(value) FILTER (share >= 0.75) AS q3 FROM shares GROUP BY ALL),
bounds AS (SELECT Pclass, column_name, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles)
SELECT v.PassengerId, v.Pclass, v.column_name, v.value, b.low, b.high
FROM vals v JOIN bounds b ON v.Pclass IS NOT DISTINCT FROM b.Pclass AND v.column_name = b.column_name
WHERE v.value < b.low OR v.value > b.high"""
