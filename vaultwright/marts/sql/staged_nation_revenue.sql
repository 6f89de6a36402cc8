-- uses: revenue_before_and_after
SELECT * EXCLUDE (is_final) FROM revenue_before_and_after WHERE is_final
