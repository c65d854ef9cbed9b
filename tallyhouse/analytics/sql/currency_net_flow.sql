SELECT
    currency,
    created_at::DATE AS transaction_date,
    sum(bought) AS bought,
    sum(sold) AS sold,
    sum(bought - sold) AS net_flow,
    sum(sum(bought - sold)) OVER (PARTITION BY currency ORDER BY transaction_date) AS cumulative_net
FROM {{trade_sides}}
GROUP BY currency, transaction_date
