"""A small market dataset covering the edge cases that the source feeds can produce.

All data is synthetic, including the malformed extracts and the error pages.
"""

import math
import random
from datetime import date, timedelta

from tests.builders import (
    PAGE_HEADERS,
    PRICE_HEADER,
    utc_timestamp,
    run_log_row,
    bar,
    download,
    indicator_row,
    html_table,
    listing,
    member,
)

# Tickers with long price histories, mapped to the index of the factor driving their returns.
_FACTORS = {
    "AAA": 0,
    "AAB": 0,
    "AAC": 0,
    "BBA": 1,
    "BBB": 1,
    "ÉCO": 2,
    "CCA": 2,
    "X-B": 1,
}


def edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "stock_prices": _price_histories() + _edge_case_bars(),
        "economic_indicators": _indicators(),
        "index_constituents": _constituents(),
        "symbol_universe": [
            ("Energy", ["AAA", "AAB", "AAA", None, "bba"]),
            (None, ["AAA", "NEW", "IDLE"]),
            ("Empty", []),
            ("Null", None),
        ],
        "price_extracts": _price_extracts(),
        "macro_extracts": _macro_extracts(),
        "constituent_pages": _pages(),
        "run_logs": _logs(),
        "backup_manifest": [
            ("fred/GDP/2026-01-31.csv", 0, utc_timestamp("2026-01-31")),
            ("fred/gdp/2026-02-01.csv", 9, utc_timestamp("2026-02-01")),
            ("fred/UNRATE/2026-02-01.csv.tmp", 9, utc_timestamp("2026-02-01")),
            ("stocks/all_tickers/2026-02-01.csv", 9, utc_timestamp("2026-02-07")),
        ],
    }


def _price_histories() -> list[tuple]:
    rng, bars = random.Random(1), []
    for offset in range(0, 2190, 3):
        day = date(2021, 1, 4) + timedelta(offset)
        factor_returns = [rng.gauss(0, 0.01) for _ in range(3)]
        for ticker, factor in _FACTORS.items():
            if rng.random() < 0.9:
                opening = round(rng.uniform(40, 60), rng.choice([2, 5, 12]))
                close = opening * (1 + factor_returns[factor] + rng.gauss(0, 0.003))
                loaded_at = str(
                    day + timedelta(rng.choice([1, 1, 1, 400]) if offset < 1780 else 1)
                )
                high_low = {
                    "high": max(opening, close) + rng.random(),
                    "low": min(opening, close),
                }
                bars.append(bar(ticker, day, opening, close, loaded_at, **high_low))
        bars.append(bar("FLAT", day, volume=offset % 2))
    return bars + rng.sample(bars, 300)


def _edge_case_bars() -> list[tuple]:
    edge_prices = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -3.0,
        0.00004,
        2.00005,
        1e6,
    ]
    edge_tickers = [
        None,
        "",
        " ",
        "aaa",
        "AAA ",
        "éco",
        'A,"B"',
        "A\nB",
        "A\r\nB",
        "\\",
        "null",
    ]
    edge_dates = [
        None,
        "2009-12-31",
        "2010-01-01",
        "2024-01-06",
        "2026-12-31",
        "2031-05-05",
    ]
    june_dates = [
        date(2024, 6, 3) + timedelta(offset) for offset in range(len(edge_prices))
    ]
    return [
        *(
            bar("OPENS", day, opening=price)
            for day, price in zip(june_dates, edge_prices)
        ),
        *(
            bar("CLOSES", day, close=price)
            for day, price in zip(june_dates, edge_prices)
        ),
        *(bar("HIGHS", day, high=price) for day, price in zip(june_dates, edge_prices)),
        *(
            bar("VOLUMES", day, volume=volume)
            for day, volume in zip(june_dates, [None, 0, -5, 2**40])
        ),
        *(bar(ticker, "2024-06-04") for ticker in edge_tickers),
        *(bar("AAB", day) for day in edge_dates),
        bar("TIE", "2024-06-03", opening=None),
        bar("TIE", "2024-06-03", volume=None),
        bar("TIE", "2024-06-03", close=50.0),
        bar("TIE", "2024-06-03", close=None, loaded="2027-01-02"),
        bar("TIE", "2024-06-04", close=0.00001, loaded="2026-01-01T23:59:59.999999"),
        bar("TIE", "2024-06-04", close=7.0, loaded="2026-01-02"),
        bar(
            "tie",
            "2024-06-04",
            opening=0.0,
            close=8.0,
            loaded="2026-01-02T00:00:00.000001",
        ),
        *(
            bar("SPLIT", day, close=80.0 + day.day, loaded="2025-01-01")
            for day in june_dates
        ),
        *(bar("SPLIT", day, close=(80.0 + day.day) / 2) for day in june_dates),
    ]


def _indicators() -> list[tuple]:
    rows, cpi = [], 250.0
    for offset in range(83):
        month = date(2020 + offset // 12, offset % 12 + 1, 1)
        cpi *= 1.006 if 20 <= offset < 44 else 1.001
        released_at, revised_at = (
            str(month + timedelta(lag_days)) for lag_days in (45, 75)
        )
        if offset % 3 == 0:
            rows.append(indicator_row("GDP", month, 20_000.0 + offset, released_at))
        if offset not in (57, 64):
            rows += [
                indicator_row(
                    "CPIAUCSL", month, 0.0 if offset == 50 else cpi, released_at
                ),
                indicator_row(
                    "FEDFUNDS",
                    month,
                    min(offset / 12, 5) if offset > 16 else 0.1,
                    released_at,
                ),
                indicator_row(
                    "UNRATE", month, 7.0 if offset > 68 else 4.0, released_at
                ),
                indicator_row("UNRATE", month, 7.1 if offset > 72 else 3.9, revised_at),
            ]
    return [
        *rows,
        *rows[:9],
        *(
            indicator_row("FEDFUNDS", "2024-01-01", value)
            for value in (None, math.nan, math.inf)
        ),
        *(
            indicator_row(series_id, "2024-02-15", 99.0)
            for series_id in (None, "fedfunds", "OTHER", "UNRATE")
        ),
        indicator_row("CPIAUCSL", None, 100.0, "2022-06-01"),
    ]


def _constituents() -> list[tuple]:
    return [
        member("AAA", added="2023-05-06"),
        member("AAA", added="2023-05-06"),
        member("aab", added="2021-01-20"),
        member("AAB", sector="Utilities", sub_industry=None),
        member("AAC", added="1957-03-04"),
        member("FLAT"),
        member("BBA", "Financials", "Banks", added="2030-01-01"),
        member("BBB", "Financials", "Banks", name=None),
        member("BBB", None, "Banks"),
        member("éco", "energy ", None),
        member("CCA", "Materials", "Wells"),
        member("X.B", "Financials"),
        member(" PAD "),
        member(""),
        member(None),
    ]


def _price_extracts() -> list[tuple]:
    multiindex_header = ",".join(
        f"\"('{name}', 'AAB')\"" for name in "Close Volume LOW High Open".split()
    )
    closes = [
        "",
        "NaN",
        "nan",
        "0",
        "-1",
        "1e999",
        "1d",
        " 2",
        "0x1p3",
        "+.5e1",
        "5.",
        "Infinity",
    ]
    volumes = [
        "",
        "NaN",
        "1.0",
        "-7",
        "9223372036854775807",
        "9223372036854775808",
        "٣",
    ]
    dates = ["2009-12-31", "2026-02-30", "2026-1-5", "2026-01-05 ", "", "2024-02-29"]
    return [
        download(
            1,
            "AAA",
            PRICE_HEADER,
            *(f"2026-11-02,1,2,1,{close},3" for close in closes),
            *(f"2026-11-03,1,2,1,2,{volume}" for volume in volumes),
            *(f"{day},1,2,1,2,3" for day in dates),
            "",
            "2026-11-04,1,2",
            "2026-11-04,1,2,1,2,3,4",
            '"2026-11-05","1","","1","2.00005","3"',
            '2026-11-06,"1,5",2,1,2,3',
        ),
        download(
            2,
            "AAB",
            f"date,{multiindex_header},Note\r",
            '2010-01-01,101,1000,90,110,100,"a,""b"""',
        ),
        download(
            3, "AAB", PRICE_HEADER, "2024-01-06,1,2,1,2,3\r", "", fetched="2027-01-06"
        ),
        download(4, "AAB", PRICE_HEADER, "2026-12-31,1,2,1,2,3", fetched="2027-01-01"),
        download(5, "bba", PRICE_HEADER, *["2026-11-02,4,5,4,5,3"] * 2),
        download(6, "BBA", PRICE_HEADER, "2026-11-02,1,2,1,2,3"),
        download(7, "NEW"),
        download(8, "NEW", ""),
        download(9, "NEW", PRICE_HEADER),
        download(10, "NEW", "<html>Too many requests</html>"),
        download(11, "NEW", PRICE_HEADER + ",close", "2026-11-02,1,2,1,2,3,2"),
        download(12, "NEW", "", PRICE_HEADER),
    ]


def _macro_extracts() -> list[tuple]:
    values = ["5.33", "5.33", ".", "NaN", "", "1e999", '"1"', "1 ", "1,2", "-2E-3"]
    lines = [f"2026-11-01,{value}" for value in values]
    return [
        download(
            1,
            "FEDFUNDS",
            "date,value",
            *lines,
            "",
            "junk",
            "2009-12-01,1",
            "2026-13-01,1",
        ),
        download(
            2,
            "FEDFUNDS",
            "2026-10-01,9\r",
            "2026-11-01,0.1\r",
            "",
            fetched="2027-01-06",
        ),
        download(3, "FEDFUNDS", "date,value", "2026-11-01,0.2", fetched="2027-01-06"),
        download(
            4, "FEDFUNDS", "Service unavailable", fetched="2027-01-06T23:59:59.999999"
        ),
        download(5, "GDP", "a,b", "2026-10-01,0.30000000000000004", "2010-01-01,1"),
        download(6, "gdp", "date,value", "2026-10-01,1"),
        download(7, "UNRATE"),
    ]


def _pages() -> list[tuple]:
    base_html = html_table(listing("AAA"), listing("AAB"))
    reclassified_row = listing("AAA", "Utilities")
    edge_case_html = (
        "<!-- <table><tr><td>old</td></tr></table> -->"
        + html_table(
            listing(
                '<a href="/x">&#65;&#x41;a</a>', "Real&nbsp;\n Estate", "JUNE 9, 2011"
            ),
            listing("aaa", "&amp;lt;Energy&gt; &#128512;", "June 31, 2011"),
            listing(" "),
            ("SHORT",),
            (),
            (*listing("AAB", added="2011-06-09<sup>[1]</sup>"), "surplus"),
        ).replace("<td>", '<TD class="c">')
        + html_table(listing("SECOND"))
    )
    duplicate_header_html = html_table(
        (*listing("AAA"), "ZZZ"), headers=(*PAGE_HEADERS, "Symbol")
    )
    return [
        download(1, "Large", base_html, fetched="2021-01-07"),
        download(2, "Large", html_table(listing("CCA")), fetched="2022-03-01T12:00"),
        download(3, "Large", base_html, fetched="2022-03-01T12:00"),
        download(4, "Large", html_table(), fetched="2023-01-01"),
        download(
            5,
            "Large",
            html_table(reclassified_row, listing("BBA", "")),
            fetched="2024-01-01",
        ),
        download(6, "Large", edge_case_html, fetched="2025-01-01"),
        download(7, "Large", "<p>Service unavailable</p>", fetched="2026-01-01"),
        download(8, "Large", base_html.replace("Symbol", "Ticker")),
        download(9, "Growth", duplicate_header_html, fetched="2024-06-01"),
        download(10, "Growth", html_table(listing("")), fetched="2024-09-01"),
        download(11, "Broken"),
    ]


def _logs() -> list[tuple]:
    rows = [
        run_log_row("a", "2026-01-31T23:10", "failure", error=None, seconds=0.0),
        run_log_row("b", "2026-01-31T23:15", "failure", error="two\nlines"),
        run_log_row("c", "2026-01-31T23:20", "SUCCESS"),
        run_log_row("d", "2026-01-31T23:59:59.999999", "failure"),
        run_log_row("e", "2026-02-01T03:00", "success", rows=None, seconds=1.005),
        run_log_row("f", "2026-02-01T03:00", "failure", error="délai"),
        run_log_row(
            "g", "2026-02-01T04:00", "success", task="ingest_stocks", seconds=math.nan
        ),
        run_log_row(
            "h", "2026-02-02T04:00", "success", task="ingest_stocks", seconds=None
        ),
        run_log_row(
            "i", "2026-02-02T04:00", "success ", task="ingest_sp500", seconds=math.inf
        ),
    ]
    return rows + rows[:5]
