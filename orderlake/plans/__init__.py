"""Jobs that write stored tables: day loads, backfill, replays and the nightly run."""
