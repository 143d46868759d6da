"""Shared SQL text for the reference queries that state what a job returns.

``SCORED_SQL`` is the scored set as a CTE: scores with a value, one per
score_id, inner-joined to the loan book; ``y`` is the label and ``p`` the score.
"""

SCORED_SQL = """scored AS (
  SELECT s.score_id, s.run_id, s.loan_id, s.model, s.split, s.score AS p, s.scored_at, s.ingested_at,
         l."default" AS y, l.issue_d, l.protected_group, l.purpose, l.grade
  FROM (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE score IS NOT NULL) s
  JOIN loan_book l ON l.loan_id = s.loan_id
)"""

# The 91-point threshold grid as exact doubles, i = 0..90.
GRID_SQL = """grid AS (
  SELECT i::INTEGER AS i, i * ((0.95e0 - 0.05e0) / 90) + 0.05e0 AS t FROM range(91) r(i)
)"""

# Average precision and ROC-AUC per (run_id, split) of a CTE named ``src``
# with columns run_id, split, p, y.
RANKING_SQL = """counts AS (
  SELECT {keys}, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg, count(*) AS rws
  FROM src GROUP BY {keys}, p
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
  FROM counts WINDOW w AS (PARTITION BY {keys} ORDER BY p DESC ROWS UNBOUNDED PRECEDING)
), ranking AS (
  SELECT {keys}, sum(rws)::BIGINT AS n, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
         CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS pr_auc,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(neg * (tp - pos / 2.0e0)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc
  FROM cum GROUP BY {keys}
)"""


def ranking_sql(keys: str) -> str:
    return RANKING_SQL.format(keys=keys)


# Confusion counts at every grid point for groups {keys} of a CTE ``src``.
GRID_COUNTS_SQL = """gc AS (
  SELECT {keys}, g.i, g.t,
         count(*) FILTER (WHERE y = 1 AND p >= g.t) AS tp,
         count(*) FILTER (WHERE y = 0 AND p >= g.t) AS fp,
         count(*) FILTER (WHERE y = 1 AND p < g.t) AS fn,
         count(*) FILTER (WHERE y = 0 AND p < g.t) AS tn,
         count(*) AS n
  FROM src CROSS JOIN grid g GROUP BY {keys}, g.i, g.t
)"""


def grid_counts_sql(keys: str) -> str:
    return GRID_COUNTS_SQL.format(keys=keys)


# Interpolated quantile edges at k/10 per group {keys} of CTE {src} over column
# {value} (nulls ignored): CTE ``edges`` with columns {keys}, k, e.
EDGES_SQL = """ranked AS (
  SELECT {keys}, {value} AS v, row_number() OVER (PARTITION BY {keys} ORDER BY {value}) - 1 AS r,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM {src} WHERE {value} IS NOT NULL
), qpos AS (
  SELECT DISTINCT {keys}, n, k, (k * (n - 1)) // 10 AS lo, (k * (n - 1)) % 10 AS rem
  FROM ranked CROSS JOIN (SELECT unnest(range(0, 11)) AS k)
), edges AS (
  SELECT {qkeys}, q.k, CASE WHEN q.rem = 0 THEN a.v ELSE a.v + (b.v - a.v) * (q.rem / 10.0e0) END AS e
  FROM qpos q JOIN ranked a ON {ajoin} AND a.r = q.lo
  LEFT JOIN ranked b ON {bjoin} AND b.r = q.lo + 1
)"""


def edges_sql(src: str, keys: list[str], value: str) -> str:
    return EDGES_SQL.format(
        src=src, keys=", ".join(keys), value=value,
        qkeys=", ".join(f"q.{k}" for k in keys),
        ajoin=" AND ".join(f"a.{k} = q.{k}" for k in keys),
        bjoin=" AND ".join(f"b.{k} = q.{k}" for k in keys))
