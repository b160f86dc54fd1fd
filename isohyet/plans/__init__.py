"""Run planning: validate requests and determine the pending days, tiles and downloads."""
