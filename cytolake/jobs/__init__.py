"""Jobs that write data: loads, batch reports, dashboard sections and incremental refreshes."""
