-- Size, depth and base value of the stored model.
WITH RECURSIVE nodes AS (SELECT DISTINCT * FROM model_trees),
d AS (
  SELECT tree_id, node_id, 0 AS depth FROM nodes WHERE node_id = 0
  UNION ALL
  SELECT n.tree_id, c.node_id, d.depth + 1 FROM d JOIN nodes n ON n.tree_id = d.tree_id AND n.node_id = d.node_id
  JOIN nodes c ON c.tree_id = n.tree_id AND c.node_id IN (n.left_child, n.right_child)
  WHERE n.feature IS NOT NULL
), ev AS (
  SELECT tree_id, sum(leaf_value * cover) / sum(cover) AS e FROM nodes WHERE feature IS NULL GROUP BY tree_id
)
SELECT CAST((SELECT count(*) FROM model_features) AS INTEGER) AS num_features,
       CAST((SELECT count(DISTINCT tree_id) FROM nodes) AS INTEGER) AS num_trees,
       (SELECT count(*) FROM nodes WHERE feature IS NULL) AS num_leaves,
       CAST((SELECT max(depth) FROM d) AS INTEGER) AS max_depth,
       (SELECT sum(e) FROM ev) AS base_value
