"""Reading the feeds: finding them, splitting their lines and setting malformed lines aside."""
