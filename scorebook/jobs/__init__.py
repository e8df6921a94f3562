"""The statistics job and the matchup job, which build slices and publish them."""
