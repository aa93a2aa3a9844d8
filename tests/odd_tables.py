"""Small synthetic versions of all input tables, deliberately full of edge cases."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache

HOT = "HOT"
ACCOUNTS = [
    HOT,
    "",
    " A1",
    "a1",
    "Ä",
    "Ｚ",
    "𠮷",
    "it's",
    'say "x", y',
    *(f"A{i}" for i in range(250)),
]
CUSTOMERS = [f"C{i}" for i in range(120)]
MONTHS = [202411, 202412, 202501]
SCORES = [
    0.0,
    0.0001,
    0.07,
    0.29,
    0.3,
    0.49996,
    0.5,
    0.50004,
    0.50005,
    0.50015,
    0.57,
    0.99995,
    1.0,
]


def _generate_transactions(rng):
    def maybe_null(value, null_rate=0.06):
        return None if rng.random() < null_rate else value

    def random_amount():
        cents = rng.choice(
            [0, -100, 100, 250, rng.randrange(-5_000, 900_000), rng.randrange(10**9)]
        )
        return Decimal(cents).scaleb(-2)

    rows, tx_seq = [], -500
    for _ in range(24_000):
        tx_seq += rng.choice([1, 1, 7, 10**6])
        if rows and rng.random() < 0.02:
            rows.append({**rng.choice(rows), "tx_seq": tx_seq})
            continue
        account = (
            HOT
            if rng.random() < 1 / 3
            else ACCOUNTS[int(len(ACCOUNTS) * rng.random() ** 6)]
        )
        if rng.random() < 0.01:
            account = f"RARE{rng.randrange(150)}"
        counterparty = rng.choice(
            [account, "", HOT, rng.choice(ACCOUNTS), f"X{rng.randrange(900)}"]
        )
        row = {
            "cust_id": maybe_null(
                "C0" if account == HOT else rng.choice([*CUSTOMERS, "nobody"])
            ),
            "tx_date": maybe_null(
                rng.choice([20060, 20060, -3, 20058 + rng.randrange(60)]), 0.15
            ),
            "tx_time": maybe_null(rng.randrange(-1, 25)),
            "drcr": maybe_null(rng.choice([0, 1, 1, 2])),
            "tx_amt": maybe_null(random_amount()),
            "pb_bal": maybe_null(random_amount()),
            "own_trans_acct": maybe_null(counterparty, 0.3),
            "own_trans_id": maybe_null(
                rng.choice(
                    [
                        "ID00000",
                        "ID00000",
                        "",
                        *CUSTOMERS[:5],
                        f"ID{rng.randrange(999)}",
                    ]
                )
            ),
            "channel_code": maybe_null(
                rng.choice([15, 17, 17, 17, 18, 1, 0, -4, 2**31 - 1])
            ),
            "branch_no": maybe_null(
                rng.choice(["B1", "b1", "B10", "B2", " ", "𠮷", "Ｚ"]), 0.7
            ),
            "emp_no": maybe_null(f"E{rng.randrange(40)}", 0.9),
            "same_number_ip": maybe_null(rng.choice([0] * 30 + [1, 2, -1])),
            "same_number_uuid": maybe_null(rng.choice([0] * 30 + [1, 1])),
            "day_of_week": maybe_null(rng.choice(["Monday", "Friday"])),
        }
        if account == "A100":
            row = {}
        if account == "A101":
            row |= {"tx_amt": Decimal("33.33"), "pb_bal": Decimal("-1.00")}
        month = rng.choice([*MONTHS, 202412, 202412])
        rows.append({**row, "tx_seq": tx_seq, "data_month": month, "acct_nbr": account})
    rng.shuffle(rows)
    return rows


def _generate_list_rows(rng, key_column, key_values, make_attributes):
    rows = []
    for month in MONTHS:
        for key_value in key_values:
            row = {key_column: key_value, "data_month": month, **make_attributes()}
            null_column = rng.choice(list(make_attributes()))
            dirty_variants = [
                [],
                [row, row],
                [row, {**row, null_column: None}],
                [row, row | make_attributes()],
            ]
            rows += rng.choice(dirty_variants + [[row]] * 8)
    return rows


def _generate_csv_files(rng):
    tx_columns = "ACCT_NBR,TX_DATE,TX_TIME,TX_AMT,PB_BAL,OWN_TRANS_ACCT,CHANNEL_CODE,SAME_NUMBER_IP,SAME_NUMBER_UUID"
    headers = {
        "predict": f"{tx_columns},CANCEL_NO_CONTACT,IS_DIGITAL,IS_FRAUD",
        "train": f"{tx_columns},CANCEL_NO_CONTACT,IS_DIGITAL,IS_FRAUD,MEMO",
        "customers": "CUST_ID,AUM_AMT,DATE_OF_BIRTH,YEARLYINCOMELEVEL,CNTY_CD",
        "risk": "ACCT_NBR,fraud_prob,is_fraud_predicted",
        "notes": "ACCT_NBR,MEMO",
    }
    numbers = [
        "1",
        "0",
        "17.0",
        "-17.9",
        " 5 ",
        "+3",
        "1e3",
        "2.5E-1",
        ".5",
        "7.",
        "0.125",
        "0.135",
        "-0.005",
        "20060",
    ]
    extremes = [
        "2147483647",
        "2147483648",
        "1e400",
        "1e-999999",
        "9999999999999999.994",
        "9999999999999999.995",
    ]
    invalid = [
        "",
        "NA",
        "N/A",
        "NaN",
        "NULL",
        "null",
        " NA",
        "Infinity",
        "0x10",
        "1d",
        "1_0",
        "不詳",
        "功",
        "--",
        "1 2",
    ]
    quoted = [
        '"1,234.565"',
        '"two\nlines"',
        '"a\r\n\r\nb"',
        '"say ""hi"""',
        '""',
        "2024-12-03",
        "2024-02-30",
    ]
    rows = []
    for file_id in range(70):
        kind = rng.choice(list(headers))
        header = [
            rng.choice(["{}"] * 5 + [" {}", "\t{}  "]).format(name)
            for name in headers[kind].split(",")
        ]
        if kind == "risk" and rng.random() < 0.6:
            header[0] = rng.choice(["", " "])
        elif rng.random() < 0.4:
            rng.shuffle(header)
        header = rng.choice(
            [header] * 7
            + [header[1:], [*header, header[0]], [name.lower() for name in header]]
        )
        lines = [""] * rng.randrange(2) + [",".join(header)]
        for _ in range(4_100 if file_id == 3 else rng.randrange(40)):
            num_fields = len(header) + rng.choice([0] * 12 + [1, -1, -len(header)])
            lines.append(
                ",".join(
                    rng.choices(numbers * 2 + extremes + invalid + quoted, k=num_fields)
                )
            )
        text = rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])
        encoded = [
            text.encode(),
            text.encode("utf-8-sig"),
            text.encode("big5"),
            f"{text}\n€".encode("cp950"),
        ]
        content = (
            encoded[0]
            if file_id == 3
            else rng.choice(encoded * 3 + [b"", text.encode() + b"\xff\xff"])
        )
        rows.append(
            {
                "file_id": file_id * 3,
                "file_name": f"{file_id}.csv",
                "file_kind": kind,
                "file_bytes": content,
            }
        )
    return rows


def _generate_responses(rng):
    texts = ["優點與風險，成功。", "問題 問題 錯誤", "plain", "", "📉𠮷 优点"]
    bodies = [None, "", "not json", '{"error": null}', '{"completion": 1}']
    for text in texts:
        payloads = [
            {"content": text},
            {"completion": text},
            {"content": [{"type": "text", "text": text}]},
        ]
        bodies += [
            json.dumps(payload, ensure_ascii=escaped)
            for payload in payloads
            for escaped in (True, False)
        ]
    timestamps = [
        None,
        *(
            datetime(2024, 12, 1, 23, 30) + timedelta(hours=hours)
            for hours in range(0, 90, 5)
        ),
    ]
    rows = [
        {
            "response_id": n,
            "received_at": rng.choice(timestamps),
            "body": rng.choice(bodies),
        }
        for n in range(200)
    ]
    return rng.choices(rows, k=400)


@cache
def build():
    """Return rows by table name, with many nulls, duplicates and conflicts.

    The data is skewed: one account has a third of the transactions.
    """
    rng = random.Random(7)
    transactions = _generate_transactions(rng)
    all_accounts = [*ACCOUNTS, *(f"RARE{i}" for i in range(170))]

    def random_score():
        return rng.choice([rng.choice(SCORES), round(rng.random() ** 2, 4)])

    def make_account_attributes():
        return {
            "cust_id": rng.choice([None, "C0", "C0", "C0", *CUSTOMERS]),
            "cancel_no_contact": rng.choice([0, 0, 0, 1, 1, 3, -1, None]),
            "is_digital": rng.choice([0, 1, 2, None]),
            "acct_open_dt": rng.choice([None, 9_000]),
        }

    def make_customer_attributes():
        return {
            "aum_amt": rng.choice([None, Decimal("25034921.50")]),
            "date_of_birth": rng.choice([None, 0, 41]),
            "yearlyincomelevel": rng.choice([None, 25, 125]),
            "cnty_cd": rng.choice([None, 1, 12]),
        }

    reports = [
        {
            "acct_nbr": account,
            "data_dt": rng.choice([None, 20058 + rng.randrange(60), 20060]),
        }
        for account in [HOT, None, "idle", *rng.sample(all_accounts, 60)]
        for _ in range(rng.choice([1, 1, 3]))
    ]
    remarks = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "cr\rlf\r\n",
        "back\\slash\\",
        "備註",
        '"',
    ]
    return {
        "bank_txns": transactions,
        "bank_accounts": _generate_list_rows(
            rng, "acct_nbr", all_accounts, make_account_attributes
        ),
        "bank_customers": _generate_list_rows(
            rng, "cust_id", CUSTOMERS, make_customer_attributes
        ),
        "watchlist": rng.sample(reports, len(reports)),
        "answer_sheet": [
            {
                "acct_nbr": rng.choice([None, "idle", *all_accounts]),
                "y": rng.choice([None, "Y"]),
                "remark": remark,
            }
            for remark in remarks * 20
        ],
        "saved_risk": [
            {"acct_nbr": account, "fraud_prob": random_score()}
            for account in rng.sample(all_accounts, 370)
        ],
        "holdout_scores": [
            {
                "tx_seq": row["tx_seq"],
                "acct_nbr": row["acct_nbr"],
                "fraud_prob": random_score(),
            }
            for row in transactions[::2]
        ],
        "csv_files": _generate_csv_files(rng),
        "llm_responses": _generate_responses(rng),
    }
