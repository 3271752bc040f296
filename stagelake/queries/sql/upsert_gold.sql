SELECT * FROM merged_gold
