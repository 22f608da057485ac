"""returnscope: returns, refund-abuse and revenue-leakage analytics on Spark.

The library turns raw marketplace feeds (orders, item lines, shoppers,
reviews, payments, products, the return desk) into one clean order-item
fact table, derives customer, product, fraud and monthly leakage marts from
it, and answers the business questions a returns team asks of them.

Every transformation is a plain ``DataFrame -> DataFrame`` function built
from Spark's own expressions, joins, aggregates and windows, so Catalyst can
prune, push down and plan them for data of any size.
"""

__version__ = "0.1.0"
