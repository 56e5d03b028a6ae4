"""kairos: availability search and slot booking over calendar tables, on Spark.

Given a table of busy calendar entries and a table of meeting requests, the
library finds the half-hour slots in which every invitee is free, books the
chosen slot as a new booking row, and keeps confidential titles and
descriptions out of scheduling results.  Every job is a lazy DataFrame plan;
nothing is collected to the driver.

Packages:
  functions  column expressions (time parsing, clock labels, titles)
  sources    declared schemas, raw readers, loaders, stores and JDBC
  operators  the relational building blocks (masks, grids, bookings, policy)
  plans      end-to-end jobs that take a folder of tables and return a result
  streaming  the same jobs over an append-only request log
"""

from kairos.settings import SlotGrid, DEFAULT_GRID, TITLE_PREFIX

__all__ = ["SlotGrid", "DEFAULT_GRID", "TITLE_PREFIX"]
