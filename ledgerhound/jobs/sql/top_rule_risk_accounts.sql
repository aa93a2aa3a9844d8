SELECT data_month, (row_number() OVER (PARTITION BY data_month ORDER BY risk_score DESC, acct_nbr))::INT AS risk_rank,
       acct_nbr, risk_score, total_ip_reuse, total_uuid_reuse, has_cancel_no_contact, digital_service_ratio
FROM {risk_indicator_features}
QUALIFY risk_rank <= 10
