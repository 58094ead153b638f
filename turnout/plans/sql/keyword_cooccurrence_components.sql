-- Keywords linked by sharing a tag's list, closed transitively; each labelled by its smallest reachable keyword.
WITH RECURSIVE members AS (
  SELECT DISTINCT id, unnest(kws) AS k FROM clean
), edges AS (
  SELECT DISTINCT a.k AS x, b.k AS y FROM members a JOIN members b ON a.id = b.id
), reach(node, other) AS (
  SELECT x, y FROM edges
  UNION
  SELECT r.node, e.y FROM reach r JOIN edges e ON e.x = r.other
), labels AS (
  SELECT node AS keyword, min(other) AS component FROM reach GROUP BY node
)
SELECT keyword, component, count(*) OVER (PARTITION BY component) AS size FROM labels
