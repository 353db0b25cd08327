-- Top 20 model features by number of splits.
WITH c AS (
  SELECT n.feature, count(*) AS split_count FROM (SELECT DISTINCT * FROM model_trees) n
  WHERE n.feature IS NOT NULL GROUP BY n.feature
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY c.split_count DESC, m.feature_index) AS INTEGER) AS rank,
         c.feature, c.split_count
  FROM c JOIN model_features m USING (feature)
)
SELECT * FROM r WHERE rank <= 20
