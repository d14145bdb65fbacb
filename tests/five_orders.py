"""A synthetic export of five orders, small enough to verify by hand. Rows are deliberately not sorted by key."""

from pathlib import Path

FILES = {
    "products": """\
product_id,product_category_name,product_photos_qty,\
product_weight_g,product_length_cm,product_height_cm,product_width_cm
p2,toys,1,500.9,10,20,30
p9,,,,5.5,5,5
p1,books,2,,,,
p3,garden,many,1200,40,15,25
""",
    "customers": """\
customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u7,01037,,SP
c2,u3,20040,rio,RJ
c3,u7,30110,betim,MG
c4,u5,80010,curitiba,PR
c5,u3,24020,niteroi,RJ
""",
    "orders": """\
order_id,customer_id,order_status,order_purchase_timestamp
o5,c1,delivered,2020-03-01 10:15:00
o1,c2,delivered,2020-02-29 23:59:59
o3,c3,shipped,2020-03-01 08:00:00
o2,c4,canceled,2020-01-01 00:00:00
o4,c5,unavailable,2020-12-31 12:00:00
""",
    "order_items": """\
order_id,product_id,price,freight_value
o5,p1,10.0,1.0
o5,p2,19.9,2.0
o1,p1,12.75,1.5
o1,p9,99.0,9.0
o3,p9,99.0,9.0
""",
    "order_payments": """\
order_id,payment_type,payment_installments,payment_value
o5,voucher,1,13.0
o5,credit_card,3,20.0
o1,boleto,1,119.5
o3,credit_card,2,108.0
o4,voucher,1,5.0
""",
    "order_reviews": """\
order_id,review_score
o5,5
o5,3
o3,1
""",
}

FCT_SALES = [
    (1, 1, 1, 61, 1, 13.0, 1, 19.9, 2.0, 1, 5),
    (2, 1, 1, 61, 1, 13.0, 1, 19.9, 2.0, 1, 3),
    (3, 1, 1, 61, 1, 13.0, 1, 10.0, 1.0, 2, 5),
    (4, 1, 1, 61, 1, 13.0, 1, 10.0, 1.0, 2, 3),
    (5, 1, 1, 61, 2, 20.0, 3, 19.9, 2.0, 1, 5),
    (6, 1, 1, 61, 2, 20.0, 3, 19.9, 2.0, 1, 3),
    (7, 1, 1, 61, 2, 20.0, 3, 10.0, 1.0, 2, 5),
    (8, 1, 1, 61, 2, 20.0, 3, 10.0, 1.0, 2, 3),
    (9, 2, 2, 60, 3, 119.5, 1, 12.75, 1.5, 2, 0),
]


def write_export(folder: Path, **overrides: str | None) -> str:
    """Write the six CSV files. ``overrides`` replaces a file's contents by name; None omits the file."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in (FILES | overrides).items():
        if text is not None:
            (folder / f"shop_{name}_dataset.csv").write_text(text, encoding="utf-8")
    return str(folder)
