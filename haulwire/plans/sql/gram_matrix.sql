WITH x AS (
    SELECT embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([e FOR e IN embedding IF isfinite(e)]) = 64
)
SELECT i::INT AS i, j::INT AS j, coalesce(sum(v[i + 1] * v[j + 1]), 0) AS cell_value
FROM range(64) a(i) JOIN range(64) b(j) ON i <= j LEFT JOIN x ON true
GROUP BY ALL
