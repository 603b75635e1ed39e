-- Captured rows without the six kinds the mirror never writes.
SELECT * FROM listener_events
WHERE event_type IS NULL OR event_type NOT IN (
  'SparkListenerTaskStart', 'SparkListenerTaskGettingResult', 'SparkListenerTaskEnd', 'SparkListenerJobEnd',
  'SparkListenerExecutorMetricsUpdate', 'org.apache.spark.scheduler.SparkListenerSpeculativeTaskSubmitted')
