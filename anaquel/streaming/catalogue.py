"""Registry of live tables by name, used by the CLI."""

from anaquel.streaming.live_table import LiveTable
from anaquel.streaming.sales import DailySales, MemberRfmMeasures, ReturnsWithSales
from anaquel.streaming.stock import StockoutAlerts
from anaquel.streaming.visits import (
    AbandonedCarts,
    ChannelConversion,
    CleanVisits,
    VisitSessions,
)

_ALL_TABLES = (
    CleanVisits,
    DailySales,
    ChannelConversion,
    StockoutAlerts,
    ReturnsWithSales,
    MemberRfmMeasures,
    VisitSessions,
    AbandonedCarts,
)

LIVE_TABLES: dict[str, type[LiveTable]] = {table.name: table for table in _ALL_TABLES}
