-- The rows of `totals` with mean = total / n to ten places. DuckDB's own avg is a double.
SELECT
    *,
    replace(abs(total)::VARCHAR, '.', '')::HUGEINT AS millionths,
    (sign(total) * (millionths // n * 10000 + (millionths % n * 10000 + n // 2) // n))::DECIMAL(38, 0) * 0.0000000001
        AS mean
FROM totals
