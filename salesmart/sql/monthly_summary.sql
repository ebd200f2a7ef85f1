-- needs: enrich_sales
SELECT year, month, region_name, zone,
       CAST(sum(final_amount) AS DOUBLE) AS total_sales,
       CAST(sum(profit) AS DOUBLE) AS total_profit,
       CAST(sum(discount_amount) AS DOUBLE) AS total_discount,
       CAST(sum(tax_amount) AS DOUBLE) AS total_tax,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sign(sum(final_amount))
            * ((2 * abs(CAST(sum(final_amount) * 100 AS HUGEINT)) + count(final_amount))
               // (2 * count(final_amount))) AS DOUBLE) / 100 AS avg_order_value,
       CAST(max(final_amount) AS DOUBLE) AS max_order_value,
       CAST(min(final_amount) AS DOUBLE) AS min_order_value,
       CASE WHEN sum(final_amount) <> 0 THEN
           CAST(sign(sum(profit)) * sign(sum(final_amount))
                * ((2 * abs(CAST(sum(profit) * 100 AS HUGEINT)) * 10000
                    + abs(CAST(sum(final_amount) * 100 AS HUGEINT)))
                   // (2 * abs(CAST(sum(final_amount) * 100 AS HUGEINT)))) AS DOUBLE) / 100
       END AS profit_margin_pct
FROM enrich_sales
GROUP BY year, month, region_name, zone
