-- include operators/fleet_summary
