"""Rankings of all customers as single SQL statements that no task runs alone.

A window without ``PARTITION BY`` moves every customer into one task.  These statements reach the
same values in parallel, and as plain SQL, so that a view can hold them:

* **Ranges.**  Customers whose id hashes to a fixed value are a sample of bounded size.  Some of its
  sorted keys split all customers into about ``RANGES`` ranges, which are then counted.  Keys end in
  the customer id, so customers who share a value spread over many ranges.
* **Cuts.**  The last customer of a tile stands at a known position.  Only the ranges that hold such
  a position are put in order, to find that customer's key; everyone else is compared with the keys.
* **Positions and running values.**  Each range is ordered by itself and adds the totals of the
  ranges before it.  The last customers of a range are copied into the next, for moving means.
* **Ranks.**  Each distinct value has one row with its cumulative count, which customers look up.

``customers`` names a relation with unique, non-NULL ids.  An order is a bigint expression, smallest first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from churnlens.functions import bands
from churnlens.sources.schemas import SERVICE_COLUMNS

#: Sampled keys (up to twice as many) and the ranges that they split a table into.
SAMPLE = 8192
RANGES = 512
#: Distinct values are numbered in blocks of this many neighbouring codes.
CODES = 100_000

REVENUE_DESC = "coalesce(-CAST(total_revenue * 100 AS BIGINT), -9000000000000000000L)"
CHARGE_DESC = "coalesce(-CAST(monthly_charge * 100 AS BIGINT), -9000000000000000000L)"
TENURE_DESC = "coalesce(-CAST(tenure_in_months AS BIGINT), -9000000000000000000L)"
TENURE_ASC = "coalesce(CAST(tenure_in_months AS BIGINT), 9000000000000000000L)"


def range_ctes(name: str, rows: str, copies: bool = False) -> str:
    """Define ``<name>_ranged``: ``rows`` (columns ``id`` and ``k``, the sort key) with the number of their range, ``part``.

    With ``copies`` the column ``also_next`` is 1 for customers near the end of their range, always including
    the last two, if another range follows.
    """
    near = ", IF(get(splits, part).near <= k, 1, 0) AS also_next" if copies else ""
    return f"""
{name}_sample AS (
  SELECT array_sort(collect_list(k)) AS keys FROM {rows}
  WHERE pmod(xxhash64(id), (SELECT greatest(1, count(*) DIV {SAMPLE}) FROM {rows})) = 0
),
{name}_splits AS (
  SELECT transform(filter(
    transform(keys, (key, i) -> struct(key AS start, keys[greatest(i - 2, 0)] AS near, i AS i)),
    s -> s.i > 0 AND s.i % greatest(2, size(keys) DIV {RANGES}) = 0
  ), s -> struct(s.start AS start, s.near AS near)) AS splits
  FROM {name}_sample
),
{name}_ranged AS (
  SELECT * EXCEPT (splits){near}
  FROM {with_part(f"(SELECT *, (SELECT splits FROM {name}_splits) AS splits FROM {rows})")}
)"""


def with_part(rows: str) -> str:
    """``rows`` with the number of ``splits`` up to ``k`` as ``part``, found by binary search among up to twice ``RANGES``.

    Each step is a projection of its own, which Spark compiles; a lambda over all splits would be interpreted.
    """
    found = f"(SELECT *, 0 AS part FROM {rows})"
    for step in (2**i for i in reversed(range((2 * RANGES - 1).bit_length()))):
        after = f"IF(get(splits, part + {step - 1}).start <= k, {step}, 0)"
        found = f"(SELECT * EXCEPT (part), part + {after} AS part FROM {found})"
    return found


def tile_ends(tiles: int) -> str:
    """Positions of the last customer of each tile but the last among ``n``; the first tiles take the remainder."""
    return f"transform(sequence(1, {tiles - 1}), t -> t * (n DIV {tiles}) + least(t, n % {tiles}))"


def cut_ctes(customers: str, orders: Sequence[tuple[str, str]]) -> str:
    """Define ``cuts``: one row with an array per order, of the keys at its wanted positions.

    ``orders`` pairs an order with an array expression of positions among ``n`` customers.  All orders
    are stacked into one, each after the one before, so that they share every pass over the table.
    """
    stacked = ", ".join(f"struct({i} AS o, {code} AS code, customer_id AS id)" for i, (code, _) in enumerate(orders))
    wanted = ", ".join(f"transform({ends}, e -> {i} * n + e)" for i, (_, ends) in enumerate(orders))
    return f"""
cut_rows AS (SELECT k.id AS id, k FROM (SELECT explode(array({stacked})) AS k FROM {customers})),
{range_ctes("cut", "cut_rows")},
cut_sizes AS (
  SELECT part, size, sum(size) OVER (ORDER BY part) - size AS before, sum(size) OVER () DIV {len(orders)} AS n
  FROM (SELECT part, count(*) AS size FROM cut_ranged GROUP BY part)
),
cut_ends AS (
  SELECT part, before, filter(flatten(array({wanted})), e -> e > before AND e <= before + size) AS ends FROM cut_sizes
),
cuts AS (
  SELECT transform(sequence(0, {len(orders) - 1}), o -> filter(array_sort(collect_list(k)), c -> c.o = o)) AS cuts
  FROM (
    SELECT /*+ BROADCAST(e) */ r.k, e.ends, e.before + row_number() OVER (PARTITION BY r.part ORDER BY r.k) AS place
    FROM cut_ranged r JOIN cut_ends e ON r.part = e.part AND size(e.ends) > 0
  )
  WHERE array_contains(ends, place)
)"""


def tiled(rows: str, tiles: Mapping[str, tuple[str, int]]) -> str:
    """``rows`` with a tile number per name, each from an order of :func:`cut_ctes` and a number of tiles.

    The tile is 1 plus the cuts that a customer comes after.
    """
    keys, numbers = [], []
    for i, (name, (code, count)) in enumerate(tiles.items()):
        keys.append(f"struct({i} AS o, {code} AS code, customer_id AS id) AS key_{i}")
        after = [f"IF(get(get(cuts, {i}), {cut}) < key_{i}, 1, 0)" for cut in range(count - 1)]
        numbers.append(f"{' + '.join(['1', *after])} AS {name}")
    return f"""(
  SELECT * EXCEPT (cuts, {", ".join(f"key_{i}" for i in range(len(keys)))}), {", ".join(numbers)}
  FROM (SELECT *, (SELECT cuts FROM cuts) AS cuts, {", ".join(keys)} FROM {rows})
)"""


def rank_ctes(customers: str, code: str) -> str:
    """Define ``ranks``: per distinct ``code`` its rank, dense rank and the customers after it, among ``n``."""
    return f"""
code_counts AS (SELECT {code} AS code, count(*) AS size FROM {customers} GROUP BY 1),
code_blocks AS (
  SELECT block, sum(size) OVER earlier AS rows_before, sum(codes) OVER earlier AS codes_before, sum(size) OVER () AS n
  FROM (SELECT code DIV {CODES} AS block, sum(size) AS size, count(*) AS codes FROM code_counts GROUP BY 1)
  WINDOW earlier AS (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
ranks AS (
  SELECT c.code, b.n,
    coalesce(b.rows_before, 0) + (sum(c.size) OVER up_to) - c.size + 1 AS place,
    coalesce(b.codes_before, 0) + row_number() OVER up_to AS dense_place,
    b.n - coalesce(b.rows_before, 0) - sum(c.size) OVER up_to AS after
  FROM code_counts c JOIN code_blocks b ON c.code DIV {CODES} = b.block
  WINDOW up_to AS (PARTITION BY b.block ORDER BY c.code ROWS UNBOUNDED PRECEDING)
)"""


def _percent_rank(before: str) -> str:
    return f"coalesce(try_divide(CAST({before} AS DOUBLE), CAST(r.n - 1 AS DOUBLE)), 0.0D)"


def first_customers(customers: str, code: str, count: int) -> str:
    """The first ``count`` customers (at least 1) in the given order, ties by id."""
    return f"""WITH {cut_ctes(customers, [(code, f"array({count}L)")])}
SELECT * EXCEPT (_tile) FROM {tiled(customers, {"_tile": (code, 2)})} WHERE _tile = 1"""


def with_tiles(customers: str, tiles: Mapping[str, tuple[str, int]]) -> str:
    """All columns of ``customers`` and a tile number per name, each from an order and a number of tiles."""
    return f"""WITH {cut_ctes(customers, [(code, tile_ends(count)) for code, count in tiles.values()])}
SELECT * FROM {tiled(customers, tiles)}"""


def top_revenue_drivers(customers: str, tiles: int = 5) -> str:
    """The first of ``tiles`` tiles by revenue, highest first."""
    return f"""WITH {cut_ctes(customers, [(REVENUE_DESC, f"slice({tile_ends(tiles)}, 1, 1)")])}
SELECT customer_id, total_revenue, customer_status, state, contract, monthly_charge, tenure_in_months
FROM {tiled(customers, {"tile": (REVENUE_DESC, 2)})} WHERE tile = 1
ORDER BY total_revenue DESC NULLS FIRST, customer_id"""


def revenue_trends(customers: str) -> str:
    """Running total and moving mean of charges by tenure, and four rankings by revenue."""
    return f"""WITH {cut_ctes(customers, [(REVENUE_DESC, tile_ends(10))])},
{rank_ctes(customers, REVENUE_DESC)},
by_tenure AS (
  SELECT customer_id AS id, struct({TENURE_ASC} AS code, customer_id AS id) AS k,
    tenure_in_months, monthly_charge, total_revenue, customer_status
  FROM {customers}
),
{range_ctes("tenure", "by_tenure", copies=True)},
charged_before AS (
  SELECT part, sum(charged) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS charged
  FROM (SELECT part, sum(monthly_charge) AS charged FROM tenure_ranged GROUP BY part)
),
trends AS (
  SELECT id AS customer_id, part, place = part AS own, tenure_in_months, monthly_charge, total_revenue, customer_status,
    sum(IF(place = part, monthly_charge, NULL)) OVER (PARTITION BY place ORDER BY k ROWS UNBOUNDED PRECEDING) AS charged,
    sum(monthly_charge) OVER last_three AS three_sum, count(monthly_charge) OVER last_three AS three_count
  FROM (SELECT *, explode(sequence(part, part + also_next)) AS place FROM tenure_ranged)
  WINDOW last_three AS (PARTITION BY place ORDER BY k ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT /*+ BROADCAST(b) */ customer_id, tenure_in_months, monthly_charge, total_revenue, customer_status,
  CAST(IF(t.charged IS NULL, b.charged, t.charged + coalesce(b.charged, 0)) AS DECIMAL(20,2)) AS running_total,
  CAST(round(try_divide(three_sum, CAST(three_count AS DECIMAL(20,0))), 6) AS DECIMAL(14,6)) AS moving_avg_3m,
  r.place AS revenue_rank, r.dense_place AS revenue_dense_rank,
  revenue_decile,
  {_percent_rank("r.after")} AS revenue_percentile
FROM {tiled("trends", {"revenue_decile": (REVENUE_DESC, 10)})} t
JOIN charged_before b ON t.part = b.part JOIN ranks r ON {REVENUE_DESC} = r.code
WHERE own"""


def churn_risk_score(customers: str) -> str:
    """Risk score with revenue percentile, tenure quartile and position by revenue."""
    return f"""WITH {cut_ctes(customers, [(TENURE_ASC, tile_ends(4))])},
{rank_ctes(customers, REVENUE_DESC)},
by_revenue AS (
  SELECT *, customer_id AS id, struct({REVENUE_DESC} AS code, customer_id AS id) AS k FROM {customers}
),
{range_ctes("revenue", "by_revenue")},
customers_before AS (
  SELECT part, sum(size) OVER (ORDER BY part) - size AS before
  FROM (SELECT part, count(*) AS size FROM revenue_ranged GROUP BY part)
)
SELECT /*+ BROADCAST(b) */ customer_id, tenure_in_months, monthly_charge, total_revenue, customer_status, contract,
  number_of_referrals, {risk_score()} AS churn_risk_score,
  {_percent_rank("(r.place - 1)")} * 100.0D AS revenue_percentile,
  tenure_quartile,
  b.before + row_number() OVER (PARTITION BY c.part ORDER BY c.k) AS customer_value_rank
FROM {tiled("revenue_ranged", {"tenure_quartile": (TENURE_ASC, 4)})} c
JOIN customers_before b ON c.part = b.part JOIN ranks r ON c.k.code = r.code"""


def customer_value_segmentation(customers: str, tiles: int = 5, flipped: bool = False) -> str:
    """Quintile scores for revenue, tenure and charge, their mean and a label, best score first."""
    orders = {"revenue_score": REVENUE_DESC, "tenure_score": TENURE_DESC, "engagement_score": CHARGE_DESC}
    turned = f"{tiles + 1} - " if flipped else ""
    scores = ", ".join(f"{turned}{name} AS {name}" for name in orders)
    return f"""WITH {cut_ctes(customers, [(code, tile_ends(tiles)) for code in orders.values()])},
scored AS (
  SELECT customer_id, total_revenue, tenure_in_months, monthly_charge, customer_status, state, {scores}
  FROM {tiled(customers, {name: (code, tiles) for name, code in orders.items()})}
),
averaged AS (
  SELECT *, CAST(round(CAST({" + ".join(orders)} AS DECIMAL(10,0)) / 3, 2) AS DECIMAL(5,2)) AS overall_value_score
  FROM scored
)
SELECT *, {case("overall_value_score", ">=", bands.VALUE_SEGMENTS, bands.VALUE_OTHERWISE)} AS value_segment
FROM averaged ORDER BY overall_value_score DESC, customer_id"""


def case(value: str, compare: str, rules: Sequence[tuple[float, str]], otherwise: str) -> str:
    """First-match banding of ``value``; NULL takes the last label."""
    return f"CASE {' '.join(f'''WHEN {value} {compare} {limit} THEN '{label}' ''' for limit, label in rules)}ELSE '{otherwise}' END"


def risk_score() -> str:
    """Sum of the points of the churn risk rules that hold."""
    rules = {
        "short_tenure": f"tenure_in_months < {bands.RISK_TENURE_MONTHS}",
        "month_to_month": "contract = 'Month-to-Month'",
        "paperless": "paperless_billing = 'Yes'",
        "bank_withdrawal": "payment_method = 'Bank Withdrawal'",
        "no_referrals": "number_of_referrals = 0",
    }
    return " + ".join(f"IF({rule}, {bands.RISK_POINTS[name]}, 0)" for name, rule in rules.items())


def total_services() -> str:
    """Number of the nine services a customer has."""
    return " + ".join(f"IF({name} = 'Yes', 1, 0)" for name in SERVICE_COLUMNS)
