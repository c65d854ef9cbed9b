SELECT
    v.*,
    h.kyc_level AS historical_kyc_level,
    h.kyc_version,
    v.created_at::DATE AS transaction_date,
    year(v.created_at)::INTEGER AS transaction_year,
    month(v.created_at)::INTEGER AS transaction_month,
    quarter(v.created_at)::INTEGER AS transaction_quarter,
    date_trunc('month', v.created_at)::TIMESTAMP AS transaction_month_start,
    date_trunc('quarter', v.created_at)::TIMESTAMP AS transaction_quarter_start
FROM {{int_transactions_with_usd}} v
JOIN {{int_user_kyc_history}} h ON h.user_id = v.user_id AND h.valid_from <= v.created_at AND v.created_at < h.valid_to
WHERE h.kyc_level IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY v.txn_id
    ORDER BY
        h.valid_from DESC, v.user_id, v.status, v.source_currency, v.destination_currency, v.created_at,
        v.source_amount, v.destination_amount, v.usd_value_estimated, v.usd_calculation_method
) = 1
