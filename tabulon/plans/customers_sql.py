"""SQL stating what the customer jobs return."""

PROFILE_CUSTOMER_MONTHS = """
WITH kept AS (
    SELECT o_custkey, strftime(o_orderdate, '%Y-%m') AS m, o_totalprice::DOUBLE AS p FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL AND NOT isnan(o_totalprice::DOUBLE)),
customers AS (SELECT DISTINCT o_custkey FROM kept),
cells AS (SELECT o_custkey, m, count(*)::DOUBLE AS orders, sum(p) AS total, min(p) AS least, max(p) AS greatest, avg(p) AS average FROM kept GROUP BY ALL),
spread AS (
    SELECT m || ' ' || name AS column_name, v FROM (SELECT DISTINCT m FROM kept) CROSS JOIN customers LEFT JOIN cells USING (o_custkey, m),
    LATERAL (VALUES ('orders', orders), ('total', total), ('least', least), ('greatest', greatest), ('average', average)) t(name, v))
SELECT column_name, count(*), count(*) - count(v), (count(*) - count(v)) / count(*), count(*), count(*) FILTER (coalesce(v, 0) <> 0),
    min(coalesce(v, 0)), avg(coalesce(v, 0)), max(coalesce(v, 0)), sum(abs(coalesce(v, 0))), sqrt(sum(coalesce(v, 0) ** 2)),
    CASE WHEN count(*) = 1 THEN 0 ELSE var_samp(coalesce(v, 0)) END
FROM spread GROUP BY column_name"""
