-- lost_destinations
SELECT * FROM lost
