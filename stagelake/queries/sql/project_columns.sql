SELECT *, unit_price - unit_cost AS unit_margin FROM silver
