SELECT msg_id, reason, raw FROM classified WHERE reason IS NOT NULL
