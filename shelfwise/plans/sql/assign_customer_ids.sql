-- Rows without an id, numbered after the highest existing id.
SELECT CAST((SELECT COALESCE(MAX(CustomerID), 0) FROM shopper_feed)
            + row_number() OVER (ORDER BY source_file ASC NULLS LAST, CustomerName ASC NULLS LAST,
                                          ContactNumber ASC NULLS LAST, Age ASC NULLS LAST, Gender ASC NULLS LAST,
                                          Location ASC NULLS LAST, SubscriptionStatus ASC NULLS LAST,
                                          PaymentMethod ASC NULLS LAST, PreviousPurchases ASC NULLS LAST,
                                          FrequencyOfPurchases ASC NULLS LAST, PreferredSeason ASC NULLS LAST,
                                          AvgReviewRating ASC NULLS LAST) AS BIGINT) AS CustomerID,
       CustomerName, ContactNumber, Age, Gender, Location, SubscriptionStatus, PaymentMethod, PreviousPurchases,
       FrequencyOfPurchases, PreferredSeason, AvgReviewRating, source_file
FROM shopper_feed WHERE CustomerID IS NULL
