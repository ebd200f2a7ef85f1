-- needs: enrich_sales
SELECT segment,
       CAST(coalesce(sum(final_amount) FILTER (WHERE payment_method = 'Card'), 0) AS DOUBLE) AS card_sales,
       CAST(coalesce(sum(final_amount) FILTER (WHERE payment_method = 'Cash'), 0) AS DOUBLE) AS cash_sales,
       CAST(coalesce(sum(final_amount) FILTER (WHERE payment_method = 'Wallet'), 0) AS DOUBLE) AS wallet_sales,
       CAST(coalesce(sum(final_amount) FILTER (WHERE payment_method = 'Bank Transfer'), 0) AS DOUBLE) AS bank_transfer_sales,
       CAST(coalesce(sum(final_amount) FILTER (WHERE payment_method = 'Gift Card'), 0) AS DOUBLE) AS gift_card_sales,
       CAST(coalesce(sum(final_amount) FILTER (WHERE payment_method = 'Instalment'), 0) AS DOUBLE) AS instalment_sales,
       CAST(coalesce(sum(final_amount) FILTER (WHERE payment_method IS NULL OR payment_method NOT IN
            ('Card', 'Cash', 'Wallet', 'Bank Transfer', 'Gift Card', 'Instalment')), 0) AS DOUBLE) AS other_sales
FROM enrich_sales
GROUP BY segment
