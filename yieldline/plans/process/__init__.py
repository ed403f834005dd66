"""Statistical process control: cycle times, control limits, gauges and failure bursts."""
