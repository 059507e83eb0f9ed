"""Tables written back as workbooks and loaded again."""

from collections import Counter

from drop_tables import specs
from sheetloom.functions.cells import MISSING_MARKERS
from sheetloom.plans import product_books as books
from sheetloom.plans.context import Workbooks
from sheetloom.sources import xlsx_writer
from sheetloom.sources.workbooks import read_workbook_files

SCHEMAS = {
    "discount": "prod_code string, term long, disc_rate double, prem_from long, prem_to long",
    "highage": "prod_code string, term long, max_age long",
}
CODES = ["hot", "HOT", " hot ", "ｈｏｔ", "O'Neil & <Co>", "a\nb", "007", "1e3", "TRUE"]


def made_up_tables(spark):
    discount = [("hot", n % 7, [0.1, None, float("nan"), float("inf"), 1e-300, 1 / 3][n % 6], -n, 2**62 + n % 3) for n in range(40)]
    discount += [(code, 1, 0.5, 0, 9) for code in [*CODES, *CODES, None, *MISSING_MARKERS]]
    highage = [(code, 1, 60) for code in [*CODES[2:], "only here", None, "NA"]]
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (("discount", discount), ("highage", highage))}


def test_tables_come_back_from_their_workbooks(spark, scratch, monkeypatch):
    monkeypatch.setattr(xlsx_writer, "MAX_ROWS", 20)  # the hot product needs several workbooks
    loaded = made_up_tables(spark)
    for _ in range(2):  # a rerun replaces the files
        files = books.write_product_workbooks(loaded, specs(), f"{scratch}/products").collect()
    assert Counter(row.prod_code for row in files) == {**dict.fromkeys([*CODES, "only here"], 1), "hot": 3}
    for name, rows in books.read_product_workbooks(spark, f"{scratch}/products", loaded, specs()).items():
        expected = Counter()
        for row in loaded[name].collect():
            if row.prod_code is not None and row.prod_code not in MISSING_MARKERS:
                finite = lambda v: None if isinstance(v, float) and not abs(v) < float("inf") else v
                expected[tuple(map(finite, row))] += 1
        assert {tuple(row)[:-1]: row.n_copies for row in rows.collect()} == expected
    wb = Workbooks(read_workbook_files(spark, f"{scratch}/products"), specs())
    assert wb.status.count() == 3 * len(files) and wb.status.where("not valid").count() == 0


def test_empty_tables_give_no_workbook(spark, scratch):
    loaded = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    assert books.write_product_workbooks(loaded, specs(), f"{scratch}/none").collect() == []
