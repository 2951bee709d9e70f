-- uses: train_flights; smoothed_train = smoothed(train_flights)
SELECT * FROM smoothed_train
