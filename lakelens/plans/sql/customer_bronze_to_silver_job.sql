SELECT * FROM usage_silver
