-- needs: enrich_sales
SELECT product_id, product_name, product_category, sub_category, brand,
       CAST(sum(final_amount) AS DOUBLE) AS total_revenue,
       CAST(sum(profit) AS DOUBLE) AS total_profit,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       count(*) AS total_orders,
       CAST(sign(sum(final_amount))
            * ((2 * abs(CAST(sum(final_amount) * 100 AS HUGEINT)) + count(final_amount))
               // (2 * count(final_amount))) AS DOUBLE) / 100 AS avg_sale_value,
       count(DISTINCT customer_id) AS unique_customers,
       CASE WHEN sum(final_amount) <> 0 THEN
           CAST(sign(sum(profit)) * sign(sum(final_amount))
                * ((2 * abs(CAST(sum(profit) * 100 AS HUGEINT)) * 10000
                    + abs(CAST(sum(final_amount) * 100 AS HUGEINT)))
                   // (2 * abs(CAST(sum(final_amount) * 100 AS HUGEINT)))) AS DOUBLE) / 100
       END AS profit_margin_pct
FROM enrich_sales
GROUP BY product_id, product_name, product_category, sub_category, brand
