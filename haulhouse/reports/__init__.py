"""Fleet, route and production reports over the trips and their status history."""
