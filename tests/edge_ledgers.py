"""Small hand-made ledgers with the awkward cases of real sheets.

All names and amounts are made up for the tests.
"""

import datetime as dt

from duesbook.sources.tables import DUES_ROWS_SCHEMA, EXPENSE_ROWS_SCHEMA

LOADED = dt.datetime(2025, 1, 1, 0, 0, 0)

# (sheet_row, month, date, flat_number, name, amount, late_charges)
DUES = [
    (1, "Feb_2024", None, "101", "Resident A", None, None),
    (2, "january_2024", None, "101", " Resident A ", "0", "50"),
    (3, "MAR 2024", "2024-03-05", "101", "Resident A", "1000", None),
    (4, "Jan_2024", "2024-01-07", "102", "Resident B", "400", None),
    (5, "Jun_2024", "soon", "102", "Resident B", "1,000", None),
    (6, "sept_2024", None, "102", "Resident C", "-100", None),
    (7, "Jan_2024", "2024-01-09", "103", "NA", "1000", None),
    (8, "Feb_2024", None, "103", None, None, None),
    (9, "Dec_2024", "2025-01-03", "104.0", "Resident D", "1000", "100"),
    (10, "july_2025", None, "104", "Resident D", None, None),
    (11, "July_2025", None, "104", "Resident D", None, None),
    (12, "Arrears_2024", "2024-04-01", "101", "Resident A", "500", None),
    (13, "opening balance", None, "101", "Resident Z", "200", None),
    (14, None, None, "105", "Resident E", "1000", None),
    (15, "Jan_2024", None, "shop", "Resident F", "1000", None),
    (16, "Jan_2024", None, "106", "  ", None, None),
]

# (sheet_row, month, date, expense_type, details, amount, spend_by)
EXPENSES = [
    (1, "Jan_2024", "2024-01-10", "Electricity", "lifts", "1000", "Treasurer"),
    (2, "jan 2024", "2024-01-20", " Electricity ", None, "400", None),
    (3, "JANUARY_2024", None, None, "stamps", "100", None),
    (4, "Jan_2024", None, "electricity", "bulb", "100", None),
    (5, "Feb_2024", None, "Cleaning", None, "tbd", None),
    (6, "Jul_2025", "2025-07-02", "Water Bill", None, "300", None),
    (7, None, None, "Solar", None, "999", None),
]


def dues_raw(spark, rows=DUES, society=1, load_id=1, loaded_at=LOADED, workbook="ledgers/soc1/maintenance_2024.xlsx"):
    data = [(society, load_id, loaded_at, workbook, *r) for r in rows]
    return spark.createDataFrame(data, DUES_ROWS_SCHEMA)


def expenses_raw(spark, rows=EXPENSES, society=1, load_id=100, loaded_at=LOADED,
                 workbook="ledgers/soc1/expenses_2024.xlsx"):
    data = [(society, load_id, loaded_at, workbook, *r, None, None) for r in rows]
    return spark.createDataFrame(data, EXPENSE_ROWS_SCHEMA)
