-- Scores points(point) with chosen_models. Each leaf is a box; a point lies in one box per tree.
boxes AS (
    WITH RECURSIVE walk AS (
        SELECT tree_id, 0 AS node_no,
            ['-inf', '-inf', '-inf', '-inf']::DOUBLE[] AS above, ['inf', 'inf', 'inf', 'inf']::DOUBLE[] AS up_to
        FROM saved_trees JOIN chosen_models USING (model_id)
        UNION ALL
        SELECT tree_id, if(goes_low, node.low_node, node.high_node),
            list_transform(above, lambda v, i: if(i = axis AND NOT goes_low, greatest(v, node.threshold), v)),
            list_transform(up_to, lambda v, i: if(i = axis AND goes_low, least(v, node.threshold), v))
        FROM (
            SELECT tree_id, above, up_to, nodes[node_no + 1] AS node, unnest([true, false]) AS goes_low,
                list_position(
                    ['sepal_length', 'sepal_width', 'petal_length', 'petal_width'], nodes[node_no + 1].measure
                ) AS axis
            FROM walk JOIN saved_trees USING (tree_id)
        )
        WHERE node.measure IS NOT NULL
    )
    SELECT model_id, tree_id, above, up_to, nodes[node_no + 1].shares AS shares
    FROM walk JOIN saved_trees USING (tree_id)
    WHERE nodes[node_no + 1].measure IS NULL
),
leaf_shares AS (
    SELECT model_id, tree_id, point, unnest(shares) AS share, generate_subscripts(shares, 1) - 1 AS class_code
    FROM (SELECT DISTINCT point FROM points)
    JOIN boxes ON point[1] > above[1] AND point[1] <= up_to[1] AND point[2] > above[2] AND point[2] <= up_to[2]
        AND point[3] > above[3] AND point[3] <= up_to[3] AND point[4] > above[4] AND point[4] <= up_to[4]
),
probabilities AS (
    SELECT model_id, point, class_code::INT AS class_code, classes[class_code + 1] AS class_name, probability,
        row_number() OVER (PARTITION BY model_id, point ORDER BY probability DESC, class_code) = 1 AS is_predicted
    FROM (SELECT model_id, point, class_code, sum(share) / count(*) AS probability FROM leaf_shares GROUP BY ALL)
    JOIN chosen_models USING (model_id)
),
answers AS (
    SELECT model_id, recency, point, class_code, class_name AS prediction, probability AS confidence
    FROM probabilities JOIN chosen_models USING (model_id)
    WHERE is_predicted
)
