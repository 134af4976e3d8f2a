"""Structured Streaming jobs that incrementally update stored tables as new files arrive.

Each job processes the available data, stops, and returns its stored table; called again with the
same ``output_dir``, it resumes from its checkpoint. With a trigger ``interval`` such as '1 minute'
it keeps running instead. ``files_per_batch`` limits the number of files per micro-batch.

No job sets a watermark. Late updates are never dropped, so results don't depend on arrival order
or batch boundaries. The trade-off is unbounded state, which is stored in RocksDB.
"""

from stallbook.streaming.alerts import (
    stream_late_delivery_alerts,
    stream_late_handovers,
)
from stallbook.streaming.geography import stream_zip_centroids
from stallbook.streaming.landing import stream_landing_files
from stallbook.streaming.orders import (
    stream_hourly_status_counts,
    stream_order_tracking,
)
from stallbook.streaming.sales import stream_seller_monthly_sales
from stallbook.streaming.stalled import stream_stalled_orders

__all__ = [
    "stream_hourly_status_counts",
    "stream_landing_files",
    "stream_late_delivery_alerts",
    "stream_late_handovers",
    "stream_order_tracking",
    "stream_seller_monthly_sales",
    "stream_stalled_orders",
    "stream_zip_centroids",
]
