"""Customer and product segment labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age-group labels and the model's code for each (65+ and unknown map to 0).
AGE_GROUP_CODES = {"18-24": 1, "25-34": 2, "35-44": 3, "45-54": 4, "55-64": 5}


def age_group(age: str | Column) -> Column:
    a = F.col(age) if isinstance(age, str) else age
    return (F.when(a.isNull(), "Unknown")
            .when(a < 18, "Under 18")
            .when(a.between(18, 24), "18-24")
            .when(a.between(25, 34), "25-34")
            .when(a.between(35, 44), "35-44")
            .when(a.between(45, 54), "45-54")
            .when(a.between(55, 64), "55-64")
            .otherwise("65+"))


def age_group_code(group: str | Column) -> Column:
    g = F.col(group) if isinstance(group, str) else group
    expr = F.lit(0)
    for label, code in reversed(list(AGE_GROUP_CODES.items())):
        expr = F.when(g == label, code).otherwise(expr)
    return expr.cast("int")


def price_band(price: str | Column) -> Column:
    """Low < 500; Mid 500-2000; High above 2000 up to 5000; otherwise Premium (null too)."""
    p = F.col(price) if isinstance(price, str) else price
    return (F.when(p < 500, "Low")
            .when(p <= 2000, "Mid")
            .when(p <= 5000, "High")
            .otherwise("Premium"))
