"""Travel diary analyses: overlapping entries, point coverage and trip chains."""
