"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import array, col, explode, transform, when

_RANGE_FRAME_OFFSET = 2**32


def once(value: Column | str) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse a body or run a model twice. Filters on a generator's output are not pushed down.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return transform(array(value), func)[0]


def last_row_group_window(
    group: Sequence[str], order: str, is_last_col: str
) -> WindowSpec:
    """Build a window whose frame is the whole group for its last row and empty for other rows.

    Rows are sorted by ``order``. A regular frame would copy the collected values into every row,
    which is quadratic, and ``groupBy`` is much slower on tiny groups. The large range offset
    leaves the frame empty for rows with a non-null sort key. The last row's sort key is null, so
    its frame ends at the row itself.
    """
    sort_key = when(~col(is_last_col), col(order).cast("long"))
    window = Window.partitionBy(*group).orderBy(sort_key.asc_nulls_last())
    return window.rangeBetween(Window.unboundedPreceding, -_RANGE_FRAME_OFFSET)
