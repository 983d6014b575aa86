SELECT * FROM item_details
