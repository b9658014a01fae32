"""Shop business codes that the jobs match against."""

# Source database whose CDC events feed the warehouse.
SHOP_DATABASE = "shop"

# ``appraise`` code for a positive review; 1202 is neutral, 1203 negative and 1204 automatic.
POSITIVE_REVIEW = "1201"

# Word cloud weight for each keyword source.
KEYWORD_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}

# Routing rule ``sink_type`` values for fact topics and dimension tables.
FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"

# Maps each SKU action ``kind`` to the fact topic it is routed to.
ACTION_TOPICS = {
    "cart": "dwd_cart_info",
    "favor": "dwd_favor_info",
    "refund": "dwd_order_refund_info",
    "comment": "dwd_comment_info",
}
