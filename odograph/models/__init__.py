"""Models trained on the travel diaries: transport modes, trip durations, destinations, traveller types and outliers."""
