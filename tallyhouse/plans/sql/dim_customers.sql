SELECT * EXCLUDE (valid_to) RENAME (valid_from AS effective_from) FROM scd_customers WHERE valid_to IS NULL
