SELECT data_month, acct_nbr,
       coalesce(sum(same_number_ip), 0)::BIGINT AS total_ip_reuse,
       coalesce(max(same_number_ip), 0)::BIGINT AS max_ip_reuse,
       coalesce(sum(same_number_uuid), 0)::BIGINT AS total_uuid_reuse,
       coalesce(max(same_number_uuid), 0)::BIGINT AS max_uuid_reuse,
       coalesce(max(cancel_no_contact), 0)::BIGINT AS has_cancel_no_contact,
       coalesce(avg(is_digital), 0) AS digital_service_ratio,
       coalesce(3 * (total_ip_reuse > 0)::INT + 3 * (total_uuid_reuse > 0)::INT + 2 * max(cancel_no_contact)::BIGINT
                + 2 * (digital_service_ratio > 0.8)::INT, 0) / 10 AS risk_score
FROM bank_txns LEFT JOIN {accepted_accounts} USING (data_month, acct_nbr)
GROUP BY data_month, acct_nbr
