"""A small dataset covering the edge cases and malformed values that the schemas allow.

All posts, prices, files and weights are synthetic test data, and the malformed text is intentional.
"""

import itertools
import math
import random
from pathlib import Path

from crowdtide import schemas
from tests.helpers import day, hour, write_table

NAN, INF = math.nan, math.inf

TITLES = [
    None,
    "",
    "BTC",
    "Daily discussion thread",
    "\N{IDEOGRAPHIC SPACE}Ethereum price outlook \t",
    "exactly 11c",
]
BODIES = [
    None,
    "",
    " \n\N{NO-BREAK SPACE}",
    "[DELETED]",
    "lol!",
    "exactly twenty chars",
    "https://example.com/a-long-link-only-post",
    "Buying bitcoin now, definitely bullish above $70000",
    "Time to sell ETH before a 20% crash",
    "I hold btc and ethereum with diamond hands, dyor",
    "I hold btc with diamond\N{NO-BREAK SPACE}hands and follow\nme nowhere",
    "The crypto market chart looks flat at 1.5 today",
    "Join our telegram for a bitcoin price giveaway",
    "Should I buy or sell crypto at 10K or at ５０%",
    "@ @alice\tsee https://example.com/a #été_1 www.example.com xhttp for my portfolio  ",
    "something is on the table",
    "the élong trend and the long_ trend took a loss",
    "a trend can run long, then stop",
    'She said "sell eth, then ""buy"" it",\r\nand left a \\ behind\r',
    "İstanbul ΟΔΟΣ 🚀 crypto price 3x in a week",
    "buy " * 511 + "eth sell " + "sell " * 600,
]
SUBREDDITS = [
    "eth",
    "ETH",
    "btc",
    "CryptoMarkets",
    "cryptomarkets",
    " eth",
    "@odd name/=%",
    "биткоин",
]
FILE_ENDINGS = [
    *(
        f"_{day(offset)}_{time}.csv"
        for offset in (-2, 0, 1, 2, 3, 4, 6, 7)
        for time in ("0005", "0910", "0950")
    ),
    f"_{day(0)}.csv",
    f"_{day(5)}_2460.csv",
    f"_2025-02-30_{day(0)}_0100.csv",
    "_0000-01-01_0100.csv",
    "_1500-03-01_0100.csv",
    "_backup_1200.csv",
]

HEADER = "title,selftext,is_comment,score,flair\n"
SNAPSHOT_TEXTS = [
    HEADER
    + 'Up,"buy, ""now""\nplease",True,5,News\nNA,null,FALSE,,""\n\n x ,5" disk,false,-3,\n',
    HEADER.replace("\n", "\r\n")
    + 'A,"two\r\nlines",true,1,\r\n\r\nA,lone\rreturn,true,2,x\r\n',
    'score,extra,is_comment,selftext,"title"\n7,,True,sell eth,T\n7,,True,sell eth,T',
    HEADER
    + "a,b,yes,1,\na,b,,1,\na,b,True,1.5,\na,b,True,9223372036854775808,\na,b,True,1,,stray\na,b\n \n",
    HEADER + 'a,buy,True,1,\na,b,True,1,"never closed\na,b,True,1,',
    HEADER + 'a,b,True,1,,"surplus and never closed',
    HEADER + 'long,"' + 'buy, ""it""\n' * 5_000 + '",False,2,\n',
    HEADER,
    "\n\r\n",
    "",
    None,
    "<html>\n<body>Too many requests</body>\n",
    "Title,selftext,is_comment,score\na,b,True,1\n",
]
SNAPSHOT_FOLDERS = [
    "reddit_data",
    "reddit_data/un zipped/Sol",
    "ETH",
    "trash",
    f"batches/eth/{day(0)}",
    f"batches/eth/{day(1)}",
    f"batches/CryptoMarkets/{day(1)}",
    "batches/eth/2025-02-30",
    f"batches/eth/{day(0)}/deeper",
]
SNAPSHOT_FILES = [
    *(
        (f"{folder}/reddit_data_Ada_{day(0)}_{index:02d}30.csv", text)
        for folder in SNAPSHOT_FOLDERS
        for index, text in enumerate(SNAPSHOT_TEXTS)
    ),
    ("ETH/ETH_preprocessed.csv", SNAPSHOT_TEXTS[0]),
    ("ETH/a.csv.tmp", SNAPSHOT_TEXTS[0]),
    ("reddit_data/100% a+b.csv", SNAPSHOT_TEXTS[0]),
    (f"batches/b/{day(2)}/x.csv", SNAPSHOT_TEXTS[0]),
]

SIGNAL_HEADER = ",".join(schemas.SIGNAL_CSV.names)
MARKET_FILES = [
    (
        "prices/eth_prices.csv",
        "Date,Close,High,Low,Open,Volume\nTicker,E,E,E,E,E\n2025-11-02,1,2.5,.5,1e3,NaN\n"
        * 2,
    ),
    (
        "prices/b_tc_prices.csv",
        "Volume,Datetime,Close,Note\r\n5,2025-11-02 01:30:00+08:00,1d,x\r\n,2025-03-09 02:30:00,inf,\r\n"
        '1,2025-11-02,"1,5",\r\n1,2025-02-30 00:00:00,1,\r\n1,2025-11-02 25:00:00,1,\r\n'
        "1,2025-11-02 01:00:00-05:30,1\r\n",
    ),
    (
        "prices/both_prices.csv",
        "Datetime,Date,Close\n2025-11-02 01:00:00,,1\n,2025-11-03 04:00:00-05:30,-0\n",
    ),
    ("prices/none_prices.csv", None),
    ("prices/blank_prices.csv", ""),
    ("prices/old/eth_prices.csv", "Date,Close\n2025-11-02,1\n"),
    (
        "price_datasets/eth_parsed.csv",
        f"date,performance\n{day(0)},0.5\n{day(0)},-1e-1\n{day(1)}, 2\n{day(2)},\nx,1\n",
    ),
    (
        "price_datasets/btc_parsed.csv",
        f"performance,performance by day,date\n1,,{day(0)}\n1,NaN,{day(1)}\n1,2\n",
    ),
    ("price_datasets/ETH_parsed.csv", f"date\n{day(0)}\n"),
    (
        "predicted_signals/eth_bart_daily_signals.csv",
        f",{SIGNAL_HEADER}\n"
        + "".join(
            f"{n},{day(n // 2)},{'BUY' * (n % 3 < 2)},0.5,x,,1,2.0,0.9,-4,bart\n"
            for n in range(9)
        )
        + "9,2025-1-1, SELL,1,1,1,1,1,1,1,\n",
    ),
    (
        "predicted_signals/btc_Mine_daily_signals.csv",
        f"daily_signal,date\nHOLD,{day(1)}\nHOLD,{day(0)},extra\n",
    ),
    (
        "predicted_signals/b_tc_bart_daily_signals.csv",
        f"daily_signal,date\nHOLD,{day(1)}\n",
    ),
    ("predicted_signals/eth_notes.txt", "run again\n"),
    (
        "sentiments/eth_all.csv",
        f"date,time,file,b_b1\n{day(0)},5,a,0.1\n{day(0)},5,a,0.2\n{day(0)},,b,x\n,5,c,1\n",
    ),
]


def posts(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id, (title, body, is_comment, _) in enumerate(
        itertools.product(TITLES, BODIES, (True, False), range(5))
    ):
        subreddit = rng.choice([*SUBREDDITS, *["eth"] * 5])
        filename = (
            f"reddit_data_x{rng.choice([*FILE_ENDINGS, *[FILE_ENDINGS[3]] * 12])}"
        )
        score = rng.choice([None, -5, -1, 0, 0, 1, 2, rng.randrange(500), 10**12])
        flair = rng.choice([None, "", "News", "news"])
        rows.append(
            (
                row_id,
                subreddit,
                rng.choice("aB"),
                filename,
                title,
                body,
                is_comment,
                score,
                flair,
                hour(row_id),
            )
        )
    return rows


def submissions(rng: random.Random) -> list[tuple]:
    rows = [
        (
            post_id,
            rng.choice([*["eth"] * 8, "ETH", "a/b"]),
            hour(post_id // 7),
            f"title {fetch}",
            rng.choice(BODIES),
            rng.choice([None, fetch]),
            rng.choice([None, "News"]),
            hour(post_id + fetch / 4),
        )
        for post_id in range(160)
        for fetch in range(rng.randint(1, 3))
    ]
    return rows + rows[::9]


def generate_comments(rng: random.Random) -> list[tuple]:
    rows = [
        (
            comment_id,
            rng.choice([158, rng.randrange(170)]),
            rng.random() < 0.8,
            rng.random() < 0.1,
            rng.choice(BODIES),
            rng.choice([None, fetch]),
            hour(fetch),
        )
        for comment_id in range(300)
        for fetch in range(rng.randint(1, 3))
    ]
    return rows + rows[::9]


def generate_bar_fetches(rng: random.Random) -> list[tuple]:
    """Generate (symbol, step, OHLCV values, fetch time) rows with revisions, duplicates, invalid values and gaps."""
    rows = []
    for symbol, n_steps in {
        "eth": 260,
        "btc": 120,
        "ETH": 12,
        "flat": 40,
        "single": 1,
        "": 30,
        "void": 3,
    }.items():
        for step in range(-30, n_steps - 30):
            if step > -30 and rng.random() < 0.05:
                continue
            for fetch in range(rng.choice([1, 1, 1, 3])):
                close = (
                    5.0
                    if symbol == "flat"
                    else 100 + 30 * math.sin(step / 9) + rng.random()
                )
                values = [close, close + 1.5, close - 1, close + 0.5, 7.0]
                if symbol != "flat":
                    values = [
                        close,
                        *(value + rng.random() / 4 for value in values[1:]),
                    ]
                if rng.random() < 0.07:
                    values[rng.randrange(5)] = rng.choice(
                        [None, NAN, INF, -INF, 0.0, -1.0]
                    )
                rows.append(
                    (
                        symbol,
                        step,
                        [None] * 5 if symbol == "void" else values,
                        hour(step + 40 * fetch),
                    )
                )
    return rows + rows[::9]


def history(rng: random.Random) -> list[tuple]:
    times = [
        "3",
        "45",
        "927",
        "0927",
        "959",
        "1400",
        "2359",
        "2400",
        "Unknown",
        "12345",
        "-1",
        "٣",
    ]
    values = [None, NAN, INF] * 10 + [rng.random() for _ in range(50)]
    rows = [
        (symbol, day(offset), time, f"file {index}", *rng.choices(values, k=6))
        for symbol in ("eth", "btc", "flat", "no bars")
        for offset in (-2, 0, 1, 2, 4, 5, 6)
        for index, time in enumerate(rng.sample(times, rng.randint(1, 8)))
    ]
    unknown_time_row = ("ETH", day(0), "Unknown", "file", *[0.5] * 6)
    already_scored_row = (
        "eth",
        day(0),
        "910",
        f"reddit_data_x_{day(0)}_0910.csv",
        *[0.25] * 6,
    )
    return [*rows, *rows[::9], unknown_time_row, already_scored_row]


def generate_forecasts(rng: random.Random) -> list[tuple]:
    invalid_probs = [
        None,
        [],
        [0.5, 0.5],
        [0.2] * 5,
        [NAN, 0, 0, 1],
        [None, 0, 0, 1],
        [INF, 0, 0, 0],
    ]
    edge_case_probs = [*invalid_probs, [0.0] * 4, [0, 0.5, 0.5, 0]]
    rows = [
        (
            strategy,
            symbol,
            day(step),
            "train" if step < 20 else "validation",
            (
                rng.choice(edge_case_probs)
                if rng.random() < 0.2
                else [rng.random() * (n < n_classes) for n in range(4)]
            ),
        )
        for strategy, n_classes in {
            "run_a": 4,
            "run_b": 3,
            "run_c": 1,
            "other": 4,
        }.items()
        for symbol in ("eth", "btc", "no bars")
        for step in range(100)
        if rng.random() < 0.9
    ]
    return rows + rows[::9]


def weights(rng: random.Random) -> list[tuple]:
    vocab = [
        "<bias>",
        "buy",
        "buying",
        "sell",
        "hold",
        "eth",
        "crypto",
        "title",
        "user",
        "http",
        "price",
        "70000",
        "i",
    ]
    signal_labels = ("buy", "sell", "hold", "neutral", "irrelevant")
    models = {
        "sentiment": (("negative", "neutral", "positive"), vocab),
        "bart": (signal_labels, vocab),
        "distilbert": (signal_labels[:3], vocab),
        "trend": (
            "1234",
            [
                "<bias>",
                *(
                    f"{name}@{step}"
                    for name in schemas.DAILY_FEATURES
                    for step in range(10)
                ),
            ],
        ),
    }
    return [
        (model, label, feature, rng.randint(-6, 6) / 4)
        for model, (labels, features) in models.items()
        for label, feature in itertools.product(labels, features)
        if rng.random() < 0.85
    ]


def write(folder: Path, seed: int = 7) -> str:
    """Write all tables and return the data directory."""
    rng = random.Random(seed)
    labels = [None, 0, 5, *[1, 2, 3, 4] * 4]
    quotes = [
        ("eth", hour(0), 1.0),
        ("eth", hour(1), NAN),
        ("btc", hour(-900), 0.0),
        ("ETH", hour(0), None),
    ]
    tables = {
        "snapshot_posts": posts(rng),
        "snapshot_files": SNAPSHOT_FILES,
        "market_files": MARKET_FILES,
        "submissions": submissions(rng),
        "thread_comments": generate_comments(rng),
        "hourly_bars": [
            (symbol, hour(step), *values, ts)
            for symbol, step, values, ts in generate_bar_fetches(rng)
        ],
        "daily_bars": [
            (
                symbol,
                day(step),
                *values,
                labels[(step * 7 + ts.day) % len(labels)] if symbol else None,
                ts,
            )
            for symbol, step, values, ts in generate_bar_fetches(rng)
        ],
        "live_quotes": [*quotes, *quotes, ("no bars", hour(0), 2.0)],
        "sentiment_history": history(rng),
        "forecast_log": generate_forecasts(rng),
        "model_weights": weights(rng),
    }
    for name, rows in tables.items():
        write_table(folder, name, rng.sample(rows, len(rows)))
    return str(folder)
