"""Totals of files whose header says where the columns are."""

from __future__ import annotations

import pytest

from tests.lines import line_table
from tillroll.plans.named_columns import totals_by_name


def test_columns_are_found_by_name(spark):
    # Made-up deliveries with columns in two orders.
    lines = line_table(spark, {
        "a.csv": ["CODE,Invoice,Description,Quantity,InvoiceDate,CustomerID,Country,PRICE",
                  '71053,1,"SIGN, BIG",2,d,,UK,1.5', "71053,2,x,2,d,,UK,2,", "71053,3,x", "other,1,71053,2,d,,UK,n/a"],
        "b.csv": ["unit_price,Invoice,Description,Quantity,InvoiceDate,CustomerID,stock_code,Country\r", "4,1,x,2,d,,85123A,UK\r"]})
    assert {tuple(r) for r in totals_by_name(lines).collect()} == {("a.csv", "71053", 3.5), ("b.csv", "85123A", 4.0)}


@pytest.mark.parametrize("header,price,message", [("a,CODE,c,d,e,f,g,h", "1", "no price in the header"),
                                                  ("a,b,c,d,e,PRICE,g,h", "1", "no item code in the header"),
                                                  ("a,CODE,c,d,e,PRICE,g,h", "n/a", "price is not a number")])
def test_unusable_files_fail(spark, header, price, message):
    with pytest.raises(Exception, match=message):
        totals_by_name(line_table(spark, {"a.csv": [header, f"1,71053,x,2,d,{price},5,UK"]})).collect()
