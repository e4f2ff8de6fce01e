"""Small order, customer and product rows for rule tests (made up for the tests)."""

from saleslake import schemas

ORDER_COLUMNS = schemas.ORDER_FIELDS + ["year", "month", "day", "source_file"]


def order(order_id, ts, customer, product, qty, price, currency="AUD", payment="card", channel="web", folder=(2026, 6, 1), src="f.csv"):
    return (order_id, ts, customer, product, qty, price, currency, payment, channel, *folder, src)


def customer(cid, tier="gold", email=None, country="AU", state="NSW", created="2024-01-01T00:00:00Z"):
    return (cid, "Ann", "Lee", email, country, state, created, tier)


def product(pid, category="Home", price="10.00", currency="AUD", active="true"):
    return (pid, f"SKU-{pid}", f"Name {pid}", category, price, currency, active)


def frames(spark, orders, customers, products):
    o = spark.createDataFrame(orders, ", ".join(f"{c} string" if c not in ("year", "month", "day") else f"{c} int" for c in ORDER_COLUMNS))
    c = spark.createDataFrame(customers, ", ".join(f"{c} string" for c in schemas.CUSTOMER_FIELDS))
    p = spark.createDataFrame(products, ", ".join(f"{c} string" for c in schemas.PRODUCT_FIELDS))
    return o, c, p
