"""Expected-result SQL (DuckDB dialect) for the reproducible clustering and the labels built on it.

The twenty assign-and-average rounds are unrolled into one CTE per round.
"""

from payrisk.plans.features_sql import RFM_BODY, VALID_EVENTS

ROUNDS = 20


def _rounds(n: int) -> str:
    parts = []
    for k in range(n + 1):
        parts.append(f"""a{k} AS (SELECT z.*, arg_min(c{k}.j, ({_dist(k)}, c{k}.j)) AS cl
         FROM z CROSS JOIN c{k} GROUP BY ALL)""")
        if k < n:
            parts.append(f"""c{k + 1} AS (SELECT c{k}.j, coalesce(u.r, c{k}.r) AS r, coalesce(u.f, c{k}.f) AS f,
                 coalesce(u.m, c{k}.m) AS m FROM c{k} LEFT JOIN (
           SELECT cl AS j, round(avg(zr), 6) AS r, round(avg(zf), 6) AS f, round(avg(zm), 6) AS m
           FROM a{k} GROUP BY cl) u ON c{k}.j = u.j)""")
    return ",\n".join(parts)


def _dist(k: int) -> str:
    return f"pow(zr - c{k}.r, 2) + pow(zf - c{k}.f, 2) + pow(zm - c{k}.m, 2)"


REPRODUCIBLE_BODY = f"""
{VALID_EVENTS}, {RFM_BODY},
mom AS (SELECT avg(Recency) AS mr, stddev_pop(Recency) AS sr, avg(Frequency) AS mf, stddev_pop(Frequency) AS sf,
               avg(Monetary) AS mm, stddev_pop(Monetary) AS sm FROM rfm),
z AS (SELECT CustomerId, Recency, Frequency, Monetary,
             (Recency - mr) / CASE WHEN sr = 0 THEN 1 ELSE sr END AS zr,
             (Frequency - mf) / CASE WHEN sf = 0 THEN 1 ELSE sf END AS zf,
             (Monetary - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS zm FROM rfm, mom),
c0 AS (SELECT 0 AS j, quantile_cont(zr, 1 / 6) AS r, quantile_cont(zf, 1 / 6) AS f, quantile_cont(zm, 1 / 6) AS m FROM z
       UNION ALL SELECT 1, quantile_cont(zr, 0.5), quantile_cont(zf, 0.5), quantile_cont(zm, 0.5) FROM z
       UNION ALL SELECT 2, quantile_cont(zr, 5 / 6), quantile_cont(zf, 5 / 6), quantile_cont(zm, 5 / 6) FROM z),
{_rounds(ROUNDS)},
rk AS (SELECT cl, row_number() OVER (ORDER BY avg(Frequency), avg(Monetary), avg(Recency) DESC, cl) - 1 AS Cluster
       FROM a{ROUNDS} GROUP BY cl),
clusters AS (SELECT a.CustomerId, a.Recency, a.Frequency, a.Monetary, CAST(rk.Cluster AS INTEGER) AS Cluster
             FROM a{ROUNDS} a JOIN rk ON a.cl = rk.cl),
profile AS (SELECT Cluster, count(*) AS customers, avg(Recency) AS mean_recency, avg(Frequency) AS mean_frequency,
                   avg(Monetary) AS mean_monetary,
                   CAST(row_number() OVER (ORDER BY avg(Frequency), avg(Monetary), avg(Recency) DESC, Cluster)
                        AS INTEGER) AS risk_rank
            FROM clusters GROUP BY Cluster),
flags AS (SELECT c.CustomerId, c.Cluster, CAST(p.risk_rank = 1 AS INTEGER) AS is_high_risk
          FROM clusters c JOIN profile p ON c.Cluster = p.Cluster)"""

REPRODUCIBLE_RFM_CLUSTERS_SQL = f"WITH {REPRODUCIBLE_BODY}\nSELECT * FROM clusters"

CLUSTER_PROFILE_SQL = f"""WITH {REPRODUCIBLE_BODY}
SELECT *, CAST(risk_rank = 1 AS INTEGER) AS is_high_risk FROM profile"""

HIGH_RISK_FLAG_SQL = f"WITH {REPRODUCIBLE_BODY}\nSELECT * FROM flags"

ATTACH_RISK_LABEL_SQL = f"""WITH {REPRODUCIBLE_BODY}
SELECT r.CustomerId, r.registered_at, r.segment, r.home_currency, r.status,
       CAST(coalesce(f.is_high_risk, 0) AS INTEGER) AS is_high_risk
FROM customer_roster r LEFT JOIN flags f ON r.CustomerId = f.CustomerId"""

CUSTOMER_RISK_PROFILE_SQL = f"""WITH {REPRODUCIBLE_BODY},
hist AS (SELECT CustomerId, count(DISTINCT AccountId) AS accounts,
                count(*) FILTER (WHERE FraudResult = 1) AS frauds,
                CAST(coalesce(sum("Value") FILTER (WHERE FraudResult = 1), 0) AS DOUBLE) AS fraud_value
         FROM dt WHERE CustomerId IS NOT NULL GROUP BY CustomerId)
SELECT c.CustomerId, c.Recency, c.Frequency, c.Monetary, coalesce(h.accounts, 0) AS accounts,
       coalesce(h.frauds, 0) AS frauds, coalesce(h.fraud_value, 0) AS fraud_value, c.Cluster, f.is_high_risk
FROM clusters c LEFT JOIN hist h ON c.CustomerId = h.CustomerId JOIN flags f ON c.CustomerId = f.CustomerId"""
