"""Price cleansing and the star schema.

Bronze bars are appended as fetched; silver keeps one bar per symbol and
day (the latest complete fetch), keyed to the ticker and calendar
dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.windows import ordinal

PRICE = T.DecimalType(18, 6)
BAR_FIELDS = ["open", "high", "low", "close", "volume"]
REQUIRED = ["ticker", "trade_date"] + BAR_FIELDS


def is_complete() -> Column:
    """Whether a bar has every one of ticker, date, prices and volume."""
    cond = F.lit(True)
    for name in REQUIRED:
        cond = cond & F.col(name).isNotNull()
    for name in BAR_FIELDS:
        cond = cond & ~F.isnan(F.col(name))
    return cond


def complete_bars(raw: DataFrame) -> DataFrame:
    return raw.where(is_complete())


def typed_bars(bars: DataFrame) -> DataFrame:
    """Cast prices to NUMERIC(18,6) and truncate volume to an integer."""
    return bars.withColumns({
        **{c: F.col(c).cast(PRICE) for c in ("open", "high", "low", "close")},
        "volume": F.col("volume").cast("bigint"),
    })


def bronze_bars(raw: DataFrame, symbols: list[str], run_date, lookback_days: int = 1) -> DataFrame:
    """Bars of a requested symbol list inside ``[run_date - lookback, run_date]``.

    Symbols are trimmed and upper-cased; an empty list is an error.  Rows
    missing any bar field are dropped, verbatim repeats (same ``id``) kept
    once; distinct fetches of one bar all stay, since bronze has no key on
    symbol and date.
    """
    end = F.to_date(F.lit(str(run_date)))
    start = F.date_sub(end, int(lookback_days))
    rows = complete_bars(raw).where(F.col("trade_date").between(start, end))
    if isinstance(symbols, DataFrame):
        # A symbol table (one string column) is matched by a semi-join, so
        # a universe-sized list never passes through the driver.
        wanted_df = symbols.select(F.upper(F.trim(symbols.columns[0])).alias("ticker"))
        wanted_df = wanted_df.where(F.length("ticker") > 0).distinct()
        rows = rows.join(wanted_df, "ticker", "left_semi")
    else:
        wanted = sorted({s.strip().upper() for s in symbols if s is not None and s.strip()})
        if not wanted:
            raise ValueError("bronze ingest needs at least one symbol")
        rows = rows.where(F.col("ticker").isin(wanted))
    rows = typed_bars(rows).dropDuplicates(["id"])
    return rows.select("id", "ticker", "trade_date", "open", "high", "low",
                       "close", "volume", "ingested_at")


def latest_fetch(raw: DataFrame) -> DataFrame:
    """One bar per (ticker, trade_date): the complete row with the greatest
    ``(ingested_at, id)``.

    Written as a grouped ``max_by`` so the map side pre-aggregates the many
    copies a heavily polled symbol lands, before the shuffle.
    """
    rows = complete_bars(raw)
    best = F.max_by(
        F.struct(*[F.col(c) for c in ("id", "open", "high", "low", "close", "volume", "ingested_at")]),
        F.struct(F.col("ingested_at"), F.col("id")))
    return (rows.groupBy("ticker", "trade_date").agg(best.alias("b"))
            .select("ticker", "trade_date", "b.*"))


def adjusted(bars: DataFrame) -> DataFrame:
    """``adj_close`` copies close; ``vwap`` is the typical price
    ``round((high + low + close) / 3, 6)``, computed exactly in decimals."""
    typed = typed_bars(bars)
    typical = F.round((F.col("high") + F.col("low") + F.col("close")) / F.lit(3), 6)
    return typed.withColumns({"adj_close": F.col("close"), "vwap": typical.cast(PRICE)})


def date_id(d) -> F.Column:
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def ticker_rows(symbols: DataFrame, profiles: DataFrame) -> DataFrame:
    """Dimension attributes of each symbol from its profile, if any.

    ``company`` is the first of long name, short name and symbol that is
    neither NULL nor empty; exchange defaults to ``UNKNOWN`` and currency to
    ``USD``; a delisting date makes the symbol inactive.
    """
    p = profiles.select(
        F.col("symbol").alias("p_symbol"), "long_name", "short_name", "sector",
        "industry", "exchange", "currency", "delisted_on")
    joined = symbols.join(p, symbols["symbol"] == p["p_symbol"], "left")
    return joined.select(
        "symbol",
        F.coalesce(F.nullif(F.col("long_name"), F.lit("")),
                   F.nullif(F.col("short_name"), F.lit("")),
                   F.col("symbol")).alias("company"),
        "sector", "industry",
        F.coalesce(F.nullif(F.col("exchange"), F.lit("")), F.lit("UNKNOWN")).alias("exchange"),
        F.coalesce(F.nullif(F.col("currency"), F.lit("")), F.lit("USD")).alias("currency"),
        F.col("delisted_on").isNull().alias("is_active"),
        F.col("delisted_on").alias("delisted_at"),
    )


DIM_TICKER_COLUMNS = ["ticker_id", "symbol", "company", "sector", "industry",
                      "exchange", "currency", "is_active", "delisted_at"]


def new_tickers(raw: DataFrame, profiles: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Dimension rows of priced symbols that ``existing`` lacks.

    New ids continue above the stored
    maximum in symbol order; the numbering runs over the distinct symbol
    list, which is bounded by the listed universe, not by bar volume.
    """
    symbols = complete_bars(raw).select(F.col("ticker").alias("symbol")).distinct()
    start = 0
    if existing is not None:
        symbols = symbols.join(existing.select("symbol"), "symbol", "left_anti")
        start = existing.agg(F.max("ticker_id")).first()[0] or 0
    new = ordinal(ticker_rows(symbols, profiles), "symbol", "ticker_id", start)
    return new.withColumn("ticker_id", F.col("ticker_id").cast("int")).select(*DIM_TICKER_COLUMNS)


def refresh_dim_ticker(raw: DataFrame, profiles: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The ticker dimension after adding unseen priced symbols; existing rows are never updated."""
    new = new_tickers(raw, profiles, existing)
    return new if existing is None else existing.select(*DIM_TICKER_COLUMNS).unionByName(new)


DIM_DATE_COLUMNS = ["date_id", "trade_date", "year", "quarter", "month", "week_of_year",
                    "day_of_month", "day_of_week", "is_trading_day", "is_month_end",
                    "is_quarter_end"]


def calendar_rows(dates: DataFrame) -> DataFrame:
    """Calendar parts of each ``trade_date``: ISO week, English weekday,
    Monday-to-Friday trading flag, calendar month and quarter ends."""
    d = F.col("trade_date")
    month_end = F.last_day(d) == d
    return dates.select(
        date_id(d).alias("date_id"), d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) < 5).alias("is_trading_day"),
        month_end.alias("is_month_end"),
        (month_end & F.month(d).isin(3, 6, 9, 12)).alias("is_quarter_end"),
    )


def new_dates(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Calendar rows of price dates that ``existing`` lacks."""
    dates = complete_bars(raw).select("trade_date").distinct()
    if existing is not None:
        dates = dates.join(existing.select("trade_date"), "trade_date", "left_anti")
    return calendar_rows(dates)


def refresh_dim_date(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The calendar dimension after adding unseen price dates."""
    new = new_dates(raw, existing)
    return new if existing is None else existing.select(*DIM_DATE_COLUMNS).unionByName(new)


FACT_COLUMNS = ["symbol", "trade_date", "ticker_id", "date_id", "open", "high", "low",
                "close", "adj_close", "volume", "vwap"]


def fact_daily_prices(raw: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The silver price fact: latest complete fetch per symbol and day with
    adjusted close, typical price and both dimension keys.

    The calendar dimension is bounded by the number of trading days and is
    broadcast; the ticker dimension is left to the size-checked join
    selection (broadcast below the threshold, shuffle join above it).
    """
    return fact_from_latest(latest_fetch(raw), dim_ticker, dim_date)


def keyless_bars(latest: DataFrame) -> DataFrame:
    """De-duplicated bars with adjusted close and typical price, named by
    ``symbol``: the fact's columns without the dimension keys."""
    return adjusted(latest).withColumnRenamed("ticker", "symbol")


def fact_from_latest(latest: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame) -> DataFrame:
    """:func:`fact_daily_prices` from already de-duplicated bars."""
    bars = keyless_bars(latest)
    keyed = (bars.join(dim_ticker.select("symbol", "ticker_id"), "symbol")
             .join(F.broadcast(dim_date.select("trade_date", "date_id")), "trade_date"))
    return keyed.select(*FACT_COLUMNS)


def price_history(fact: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The fact joined back to both dimensions."""
    t = dim_ticker.select("ticker_id", F.col("symbol").alias("t_symbol"), "company", "sector")
    d = dim_date.select("date_id", "year", "month", "day_of_week", "is_trading_day")
    return (fact.join(t, "ticker_id").join(F.broadcast(d), "date_id")
            .select("symbol", "trade_date", "open", "high", "low", "close", "volume",
                    "company", "sector", "year", "month", "day_of_week", "is_trading_day"))


def unpivot_panel(panel: DataFrame, date_col: str = "date",
                  fields=("open", "high", "low", "close", "volume")) -> DataFrame:
    """A wide vendor panel (a date, then ``<TICKER>_<field>`` columns) to one
    row per date and ticker.

    Column names are lower-cased with spaces turned to underscores before
    matching fields; the ticker is the column-name prefix as written.  A
    panel with flat field columns holds a single ticker, given as a literal
    through ``single_ticker``.  Rows with any NULL field are dropped and
    volume is truncated to an integer.  The unpivot is a per-row
    ``inline`` of an array of structs: no shuffle.
    """
    return _unpivot(panel, date_col, fields, None)


def unpivot_single(panel: DataFrame, ticker: str, date_col: str = "date",
                   fields=("open", "high", "low", "close", "volume")) -> DataFrame:
    """The flat single-ticker panel case of :func:`unpivot_panel`."""
    return _unpivot(panel, date_col, fields, ticker)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _unpivot(panel: DataFrame, date_col: str, fields, single_ticker):
    norm = {c: c.lower().replace(" ", "_") for c in panel.columns}
    date_name = [c for c in panel.columns if norm[c] == date_col.lower()]
    if not date_name:
        raise ValueError(f"panel has no {date_col!r} column")
    groups: dict[str, dict[str, str]] = {}
    for col in panel.columns:
        n = norm[col]
        for f in fields:
            if single_ticker is not None and n == f:
                groups.setdefault(single_ticker, {})[f] = col
            elif single_ticker is None and n.endswith("_" + f):
                prefix = col[: len(col) - len(f) - 1]
                groups.setdefault(prefix, {})[f] = col
    # One SQL text for all tickers: a Column object for every cell takes seconds per hundred tickers to build.
    structs = []
    for ticker, cols in sorted(groups.items()):
        if set(cols) != set(fields):
            continue
        values = ", ".join(f"cast({_quoted(cols[f])} AS double) AS {_quoted(f)}" for f in fields)
        structs.append(f"struct(cast(X'{ticker.encode().hex()}' AS string) AS ticker, {values})")
    long = panel.select(F.col(_quoted(date_name[0])).alias("trade_date"), F.expr(f"inline(array({', '.join(structs)}))"))
    keep = F.lit(True)
    for f in fields:
        keep = keep & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return (long.where(keep)
            .withColumn("volume", F.col("volume").cast("bigint"))
            .select("trade_date", "ticker", *fields))


def normalize_vendor_bars(long: DataFrame, ingested_at=None) -> DataFrame:
    """A long vendor frame to bronze rows: column names lower-cased with
    spaces turned to underscores, ticker, date and OHLCV kept, a row with
    any of them missing dropped, prices as NUMERIC(18,6), volume truncated
    to an integer, and ``ingested_at`` stamped (now unless given)."""
    renamed = long.toDF(*[c.lower().replace(" ", "_") for c in long.columns])
    if "trade_date" not in renamed.columns and "date" in renamed.columns:
        renamed = renamed.withColumnRenamed("date", "trade_date")
    stamp = F.localtimestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp_ntz")
    rows = complete_bars(renamed.select(*REQUIRED))
    return typed_bars(rows).withColumn("ingested_at", stamp)
