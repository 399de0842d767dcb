"""Jobs that check, repair, backfill and publish the stored history."""
