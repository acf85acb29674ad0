"""Models, reports and jobs: trips, trip reports, events and tallies."""
