SELECT promo_id, promo_name, discount_percent AS promo_discount_pct, start_date, end_date,
       category AS promo_category
FROM promotions
