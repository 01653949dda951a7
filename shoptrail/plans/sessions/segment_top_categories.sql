SELECT * FROM segment_leaders
