"""Exports with awkward rows added. All of it is made up and deliberately corrupted for the tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creditmart import schemas
from tests.builders import attribute, click, financial, make_loan

NUMBERS = (
    *(
        None,
        "",
        " ",
        "0",
        "-0.0",
        "+7",
        " 6 ",
        "\t6\n",
        "6.",
        ".5",
        "-6.7",
        "6.5",
        "2.675",
        "0.125",
        "007",
    ),
    *(
        "1e3",
        "1E-2",
        "1e39",
        "-1e39",
        "3e9",
        "2147483648",
        "-2147483649",
        "16777217",
        "9" * 50,
    ),
    *(
        "NaN",
        "Infinity",
        "5f",
        "0x10",
        "1_000",
        "1,250.00",
        "12.50_",
        "__3__",
        "$ -4",
        "1.2.3",
        "-",
        "\x016",
        "６",
    ),
)
DATES = (
    *(
        None,
        "",
        "2024-3-1",
        " 2024-03-01 ",
        "2024-03-01T09:30",
        "2024-03-01 late",
        "2024-03-15",
        "2024-02-30",
    ),
    *(
        "2024-03",
        "2024",
        "01/03/2024",
        "0000-01-01",
        "2019-01-01",
        "2025-01-01",
        "2027-06-30",
        "2024-03-01x",
    ),
)
IDS = (None, "", "ODD", "odd", "ODD ", "É", "\U0001f600", "Ａ", 'a,"b"\\', "two\nlines")
CATEGORIES = (None, "", "Good", "good", "Good ", " Good", "_", "9a", "Élevé", "Unknown")
CREDIT_HISTORY_AGES = (
    None,
    "NA",
    "1 YEAR",
    "7months",
    "1.5 years",
    "3 Months, 2 Years",
    "2\tyears 9 yrs",
    "9" * 30 + " years",
)


def _make_loan_rows(overdue_amt: str) -> list[dict]:
    overdue_fields = {"snapshot_date": "2024-03-01", "overdue_amt": overdue_amt}
    return [
        *(
            make_loan(**overdue_fields | {"loan_id": f"N-{column}-{i}", column: value})
            for column in ("installment_num", "due_amt", "overdue_amt", "balance")
            for i, value in enumerate(NUMBERS)
            if not (column == "overdue_amt" and value == "9" * 50)
        ),
        *(
            make_loan(loan_id=f"D{i}", snapshot_date=value, loan_start_date=value)
            for i, value in enumerate(DATES)
        ),
        *(
            make_loan(loan_id=loan_id, customer_id=customer_id, **overdue_fields)
            for loan_id in IDS
            for customer_id in IDS[:4]
        ),
        *(
            make_loan(loan_id="RIVAL", balance=balance, **overdue_fields)
            for balance in ("1", "1.0", "2", None)
        ),
        *(
            make_loan(
                loan_id="SPELLS",
                installment_num=str(month),
                snapshot_date=f"2024-{month}-1",
                overdue_amt=amount,
            )
            for month, amount in (
                (1, "5"),
                (2, "0"),
                (3, overdue_amt),
                (4, "9000"),
                (7, "5"),
                (11, "5"),
                (12, "5"),
            )
        ),
        dict.fromkeys(schemas.LOAN_TYPES),
    ]


def _make_financial_rows(snapshot_date: str) -> list[dict]:
    numeric_columns = (
        "annual_income",
        "num_of_loan",
        "changed_credit_limit",
        "outstanding_debt",
    )
    return [
        *(
            financial(customer_id=f"N-{column}-{i}", **{column: value})
            for column in numeric_columns
            for i, value in enumerate(NUMBERS)
        ),
        *(financial(customer_id="DATES", snapshot_date=value) for value in DATES),
        *(
            financial(
                customer_id=customer_id, snapshot_date=snapshot_date, interest_rate=rate
            )
            for customer_id in IDS
            for rate in ("1", "1", "2")
        ),
        *(
            financial(customer_id="MIX", credit_mix=value, payment_of_min_amount=value)
            for value in CATEGORIES
        ),
        *(
            financial(
                customer_id="HISTORY", credit_history_age=value, snapshot_date=None
            )
            for value in CREDIT_HISTORY_AGES
        ),
        dict.fromkeys(schemas.FINANCIAL_COLUMNS),
    ]


_LOAN_HEADER = ",".join(make_loan())
_LOAN_LINE = ",".join(make_loan().values())
FILES = {
    "odd/features_attributes.csv": (
        '\r\n\nAGE,"Name",,age,customer_id,Extra\r\n1,"a,""b""",x,2,C1,e\r\n\r\n,"",,,, \n3\n4,n,x,5,C2,e,more\n \n'
    ),
    "odd/lms_loan_daily.csv": f"{_LOAN_HEADER}\n{_LOAN_LINE}\n{_LOAN_LINE}\n{_LOAN_LINE},\nL9,C9",
    "odd/types.csv": (
        "a,b,c,d,e,f,g,É\n007,2147483648,1,2024-02-29,2024-02-29,,9223372036854775808,1\n-1,1,.5e1,,1,,1, 1\n"
    ),
    "short/lms_loan_daily.csv": "loan_id,customer_id\nL1,C1\n",
    "empty/lms_loan_daily.csv": "",
    "empty/nothing.csv": "\n\r\n",
    "bare/features_financials.csv": "customer_id",
    "bare/...csv": "x\n1\n",
    "bare/a b=c%.csv": "x\n1\n",
    "top.csv": "x\n1\n",
    "odd/deep/features_attributes.csv": "age\n1\n",
    "odd/features_attributes.CSV": "age\n1\n",
}

EDGE_CASE_ROWS = {
    schemas.LOANS: _make_loan_rows("1000"),
    schemas.LOAN_REDELIVERY: _make_loan_rows("2500")[::2],
    schemas.FINANCIALS: _make_financial_rows("2023-05-01"),
    schemas.FINANCIALS_UPDATE: [
        *_make_financial_rows("2023-05-01")[::2],
        financial(customer_id="NEW", credit_mix="Unheard"),
    ],
    schemas.ATTRIBUTES: [
        *(
            attribute(customer_id=f"N-annual_income-{i}", age=value)
            for i, value in enumerate((*NUMBERS, "130", "131"))
        ),
        *(
            attribute(customer_id=customer_id, name=customer_id)
            for customer_id in IDS * 2
        ),
        *(attribute(customer_id="JOBS", occupation=value) for value in CATEGORIES),
        dict.fromkeys(schemas.ATTRIBUTE_COLUMNS),
    ],
    schemas.CLICKSTREAM: [
        *(click(customer_id="TIES", fe_1=value, fe_20=value) for value in NUMBERS),
        *(click(customer_id="DATES", snapshot_date=value) for value in DATES),
        *(
            click(customer_id=customer_id, fe_2=value, snapshot_date=None)
            for customer_id in IDS
            for value in (None, "-1", "2147483647") * 2
        ),
        dict.fromkeys(schemas.CLICKSTREAM_TYPES),
    ],
    schemas.DELIVERIES: [
        {"file_path": path, "file_text": text} for path, text in FILES.items()
    ],
}


def write_edge_case_exports(source_dir: Path, output_dir: Path) -> Path:
    """Copy the exports from ``source_dir`` to ``output_dir``, appending ``EDGE_CASE_ROWS``."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def write_empty_exports(source_dir: Path, output_dir: Path) -> Path:
    """Write empty exports to ``output_dir`` with the same schemas as those in ``source_dir``."""
    for name in EDGE_CASE_ROWS:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return output_dir
