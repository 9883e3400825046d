"""The jobs: typing the feed, building the star, marts, reports and checks."""
